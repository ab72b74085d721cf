"""Adoption, economy, group, remittance, trade and merchant operators on small tables
built here (made-up figures for the test)."""

from __future__ import annotations

import datetime as dt

from pesaflow.operators import adoption as AD
from pesaflow.operators import agents as AG
from pesaflow.operators import economy as EC
from pesaflow.operators import fiscal as FI
from pesaflow.operators import group as GR
from pesaflow.operators import remittances as RM


def test_adoption_marts(spark):
    subs = spark.createDataFrame([("2024-01", 100), ("2024-02", 0), ("2024-03", 50)], "period string, subscribers bigint")
    usage = spark.createDataFrame([("2024-01", 10, 500.0, 20, 5), ("2024-02", 15, 300.0, 1, 1)],
                                  "period string, transaction_count bigint, transaction_volume double, "
                                  "insurance_subscribers bigint, investment_subscribers bigint")
    a = {r.period: r for r in AD.arpu(subs, usage).collect()}
    assert a["2024-01"].arpu_kes == 5.0 and a["2024-02"].arpu_kes is None and a["2024-03"].arpu_kes is None
    c = {r.period: r for r in AD.cross_sell_rate(subs, usage).collect()}
    assert c["2024-01"].insurance_cross_sell_rate == 20.0 and c["2024-02"].investment_cross_sell_rate is None
    m = {r.period: r.pure_mobile_users for r in AD.product_mix(subs, usage).collect()}
    assert m == {"2024-01": 75, "2024-02": -2, "2024-03": None}
    g = [(r.period, r.prev_month_count, r.growth_rate) for r in AD.adoption_curve(usage).orderBy("period").collect()]
    assert g == [("2024-01", None, None), ("2024-02", 10, 50.0)]
    seg = spark.createDataFrame([("p", "a", 30.0, 1), ("p", "b", 10.0, 3), ("q", "a", 0.0, 0)],
                                "period string, segment string, revenue double, subscribers bigint")
    s = {(r.period, r.segment): r for r in AD.segment_contribution(seg).collect()}
    assert s[("p", "a")].revenue_share_pct == 75.0 and s[("p", "b")].subscriber_share_pct == 75.0
    assert s[("q", "a")].revenue_share_pct == 0.0


def test_economy_marts(spark):
    gdp = spark.createDataFrame([(2022, "Agri", 100.0), (2022, "Trade", 300.0), (2023, "Agri", 200.0)],
                                "year int, industry string, gdp_current_prices_m_kes double")
    rev = spark.createDataFrame([(2022, 20.0), (2022, 20.0)], "year int, actual_m_kes double")
    t = {r.year: r for r in EC.tax_to_gdp(gdp, rev).collect()}
    assert t[2022].tax_to_gdp_ratio_percent == 10.0 and t[2023].total_revenue_m_kes is None
    growth = spark.createDataFrame([("Agri", 2022, 1.5), ("Current Prices", 2022, None), ("Mining", 2023, 2.0)],
                                   "industry string, year int, growth_rate_percent double")
    merged = EC.merge_economic_survey(gdp, growth)
    assert sorted((r.industry, r.year) for r in merged.collect()) == [
        ("Agri", 2022), ("Agri", 2023), ("Mining", 2023), ("Trade", 2022)]
    ranked = [(r.year, r.industry) for r in EC.gdp_ranking(merged, since=2022).collect()]
    assert ranked == [(2023, "Mining"), (2023, "Agri"), (2022, "Trade"), (2022, "Agri")]
    sectors = spark.createDataFrame([("s", 2022, 1000.0, 80.0), ("s", 2023, 1000.0, 120.0)],
                                    "sector string, year int, sector_gdp_m_kes double, actual_vat_m_kes double")
    v = EC.vat_efficiency_trend(EC.vat_gap(sectors)).orderBy("year").collect()
    assert v[0].vat_gap_m_kes == 80.0 and v[0].c_efficiency_ratio == 0.5 and v[1].prev_year_efficiency == 0.5
    tp = spark.createDataFrame([("P1", "Nairobi", "ICT", dt.date(2024, 1, 5), True),
                                (None, "Nairobi", "ICT", dt.date(2024, 1, 9), True),
                                ("P3", "Nairobi", "ICT", dt.date(2024, 1, 20), False)],
                               "pin string, county string, sector string, registration_date date, is_active boolean")
    r = EC.registrations_summary(tp).collect()[0]
    assert (r.new_registrations, r.active_registrations, r.registration_month) == (2, 2, dt.date(2024, 1, 1))


def test_group_marts(spark):
    subs = spark.createDataFrame([("2024", "KE", 10.0, 1300.0), ("2024", "UG", 5.0, 650.0)],
                                 "period string, subsidiary string, profit_usd double, profit_kes double")
    g = GR.group_profit(subs).collect()[0]
    assert (g.total_profit_usd, g.subsidiary_count) == (15.0, 2)
    filings = spark.createDataFrame([("KE", "2024", 2, {"total_assets": 9.0}),
                                     ("KE", "2024", 1, {"total_assets": 5.0, "roa_percent": 3.0}),
                                     ("UG", "2024", 1, {"total_assets": 2.0, "deposits": 1.0})],
                                    "subsidiary string, period string, filed_order int, metrics map<string,double>")
    c = {r.metric: r.value for r in GR.consolidate_metrics(filings).collect()}
    assert c == {"total_assets": 7.0, "deposits": 1.0}
    tr = spark.createDataFrame([("KE", "UG", "loan", 5.0), ("KE", "UG", "loan", 1.0)],
                               "from_subsidiary string, to_subsidiary string, transaction_type string, amount double")
    assert [tuple(r) for r in GR.intercompany_eliminations(tr).collect()] == [("KE_UG_loan", 6.0)]
    meta = spark.createDataFrame([("A", "Kenya", "East"), ("B", "Kenya", "East"), ("C", "DRC", "Central")],
                                 "subsidiary_name string, country string, region string")
    cust = spark.createDataFrame([("A", 1, 0.5, "Active Loan", "Poor (300-579)", 10.0),
                                  ("B", 2, 0.7, "None", "Good", 20.0)],
                                 "subsidiary_name string, customer_id int, digital_engagement_score double, "
                                 "loan_status string, credit_score_bucket string, account_balance_usd double")
    e = {r.country: r for r in GR.regional_engagement(meta, cust).collect()}
    assert e["Kenya"].total_customers == 2 and abs(e["Kenya"].avg_digital_score - 0.6) < 1e-12
    assert e["Kenya"].loan_penetration_pct == 50.0 and e["Kenya"].high_risk_pct == 50.0
    assert e["DRC"].total_customers == 0 and e["DRC"].loan_penetration_pct is None


def test_remittances_trade_and_agents(spark):
    tr = spark.createDataFrame([("UK", 100.0, 5.0), ("UK", 300.0, 3.0), ("US", 0.0, 1.0)],
                               "sender_country string, amount_usd double, fee_usd double")
    top = [r.sender_country for r in RM.top_corridors(tr).collect()]
    assert top == ["UK", "US"]
    f = {r.sender_country: r for r in RM.remittance_fees(tr).collect()}
    assert f["UK"].mean_fee_pct == 3.0 and f["UK"].overall_fee_pct == 2.0 and f["US"].mean_fee_pct is None
    feed = spark.createDataFrame([("0303", "Fish", 2023, "CN", 2000.0, 1e6), ("0303", "Fish", 2023, "CN", 2000.0, 1e6)],
                                 "hs_code string, commodity string, year int, origin_country string, weight_kg double, "
                                 "value_usd double")
    u = FI.union_trade_feeds([feed, feed.limit(0)]).collect()
    assert len(u) == 1 and u[0].value_m_kes == 130.0 and abs(u[0].duty_m_kes - 30.875) < 1e-9
    columns = "hs_code string, year int, origin_country string, value_m_kes double"
    duty = spark.createDataFrame([("0303", 2023, "IN", 5.0), ("0303", 2023, "IN", 5.0), ("8703", 2023, "IN", 9.0), ("8703", 2023, "JP", 1.0)], columns)
    reported = spark.createDataFrame([("0303", 2023, "IN", 12.0), ("8703", 2023, "IN", 4.0), ("9999", 2023, "IN", 4.0)], columns)
    found = {r.origin_country: r for r in FI.trade_discrepancy(duty, reported).collect()}
    assert tuple(found["IN"])[2:] == (19.0, 20.0, 6.0, 1, 30.0, True)
    assert tuple(found["JP"])[2:] == (1.0, 0.0, 0.0, 0, None, False)
    rows = spark.createDataFrame([(1, "T2", dt.datetime(2024, 1, 2), None, "Kisumu", 2.0),
                                  (1, "T1", dt.datetime(2024, 1, 1), "Ann", None, 3.0)],
                                 "agent_id bigint, transaction_id string, transaction_time timestamp, agent_name string, "
                                 "county string, transaction_amount double")
    rows = rows.selectExpr("*", "cast(null as string) as ward", "cast(null as double) as latitude",
                           "cast(null as double) as longitude")
    a = AG.agents_from_transactions(rows).collect()[0]
    assert (a.agent_name, a.county, a.transactions, a.transaction_value) == ("Ann", "Kisumu", 2, 5.0)
    merchants = spark.createDataFrame([(1, "Nairobi", "Retail", 10.0), (2, "Nairobi", "Retail", 5.0)],
                                      "merchant_id bigint, county string, category string, monthly_volume double")
    d = AG.merchant_density(merchants).collect()[0]
    assert (d.merchants, d.volume) == (2, 15.0)
    flows = spark.createDataFrame([(dt.date(2024, 1, 1), 10.0, 4), (dt.date(2024, 1, 2), 5.0, 0), (None, 1.0, 1)],
                                  "date date, amount double, count int")
    s = {r.date: r.avg_transaction_value for r in AG.stage_flow_summary(flows).collect()}
    assert s == {dt.date(2024, 1, 1): 2.5, dt.date(2024, 1, 2): None}


def test_npl_bridge(spark):
    from pesaflow.operators.banking import reconcile_npl, returned_npl
    reports = [("A", 100.0, 1), ("A", 999.0, 2), ("B", 100.0, 1), ("C", 100.0, 1), ("D", 100.0, 1), ("E", 0.0, 1)]
    returns = spark.createDataFrame(
        [(b, 2024, "non_performing_loans", v, dt.date(2024, 6, d)) for b, v, d in reports]
        + [(b, 2024, "npl_ratio_pct", 5.0, dt.date(2024, 6, 1)) for b in "ABCDE"],
        "bank_id string, year int, metric string, value double, reported_date date")
    published = spark.createDataFrame(
        [("A", 2024, 96.0, 4.5), ("B", 2024, 93.0, 5.0), ("C", 2024, 80.0, 7.0), ("E", 2024, 8.0, None)],
        "bank_id string, year int, amount double, ratio double")
    got = {r.bank_id: r for r in reconcile_npl(returned_npl(returns), published).collect()}
    assert got["A"].status == "reconciled" and got["A"].agreed_npl == 98.0 and got["A"].ratio_gap == 0.5
    assert got["B"].status == "minor_variance" and got["B"].agreed_npl == 100.0
    assert got["C"].status == "unreconciled" and got["C"].difference_pct == 20.0 and got["C"].ratio_gap == -2.0
    assert got["D"].status == "incomplete" and got["D"].difference is None
    assert got["E"].status == "incomplete" and got["E"].agreed_npl is None


def test_macro_indicators_and_allocation(spark):
    from pesaflow.operators.fiscal import allocate_by_weight
    from pesaflow.operators.reports import extract_macro_indicators
    pages = spark.createDataFrame([
        (1, 5, "Trade. The total exports rose to KSh 71.2 billion while the value of imports was KSh 1,59.0 billion"),
        (1, 9, "Figure 1: Inflation rates 8.1 9.0 9.23"),
        (1, 10, "Exchange rates\n1 US Dollar........ 113.38 113.66 125.45\n1 Euro 130.1")],
        "doc_id bigint, page_no int, text string")
    got = {r.indicator: r.value for r in extract_macro_indicators(pages).collect()}
    assert got == {"Total Exports": 71200.0, "Total Imports": 159000.0, "Inflation Rate": 9.23, "USD/KES Rate": 125.45}
    totals = spark.createDataFrame([(2024, 1, 1000.0, 1100.0)], "year int, month int, actual double, target double")
    alloc = {r.tax_head: (r.actual_m_kes, r.target_m_kes) for r in allocate_by_weight(totals).collect()}
    assert alloc == {"income_tax": (400.0, 440.0), "customs": (350.0, 385.0), "vat": (150.0, 165.0),
                     "excise": (100.0, 110.0)}
