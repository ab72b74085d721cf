"""Public-finance and lending jobs: loan vintages, tax revenue and customs duty."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pesaflow.functions.columns import money
from pesaflow.operators import economy
from pesaflow.operators import fiscal as X
from pesaflow.operators import loans as LN
from pesaflow.session import new_location
from pesaflow.sources.files import table_scan_with_fallback
from pesaflow.sources.sinks import export_snapshot, same_rows, written
from pesaflow.sources.tables import read_table


def vintage_curves(spark, base):
    return LN.vintage_curves(read_table(spark, base, "loan_book"))


def vintage_matrix(spark, base):
    return LN.vintage_matrix(read_table(spark, base, "loan_book"))


def collection_efficiency(spark, base):
    return LN.collection_efficiency(read_table(spark, base, "loan_book"))


def vintage_performance(spark, base):
    return LN.vintage_performance(read_table(spark, base, "loan_book"))


def revenue_by_tax_head(spark, base):
    return X.revenue_by_tax_head(read_table(spark, base, "tax_collections"))


def target_vs_actual(spark, base):
    return X.target_vs_actual(read_table(spark, base, "tax_collections"))


def tax_head_summary(spark, base):
    return X.tax_head_summary(read_table(spark, base, "tax_collections"))


def duty_collection(spark, base):
    return X.duty_collection(read_table(spark, base, "customs_declarations"))


def trade_by_hs_code(spark, base):
    return X.trade_by_hs_code(duty_collection(spark, base))


def under_valuation(spark, base):
    return X.under_valuation(read_table(spark, base, "customs_declarations"))


def origin_risk_matrix(spark, base):
    return X.origin_risk_matrix(read_table(spark, base, "customs_declarations"))


def overdraft_performance(spark, base):
    return LN.overdraft_performance(read_table(spark, base, "loan_book"))


def shipment_risk(spark, base):
    return X.shipment_risk(read_table(spark, base, "customs_declarations"))


# Gross domestic product at current prices, in million KES.
GDP_M_KES = {2021: 41621226, 2022: 46914777, 2023: 52309268, 2024: 56646868, 2025: 61356874}


def tax_to_gdp(spark, base, gdp_m_kes: dict[int, float] = GDP_M_KES):
    """Tax revenue of each year as a share of gross domestic product. A year that is only partly
    collected is not scaled up."""
    gdp = spark.createDataFrame([(y, str(v)) for y, v in gdp_m_kes.items()], "year int, gdp string").select(
        "year", money("gdp").alias("gdp_current_prices_m_kes"))
    revenue = revenue_by_tax_head(spark, base).withColumnRenamed("actual", "actual_m_kes")
    return economy.tax_to_gdp(gdp, revenue).select(
        "year", money("total_gdp_m_kes").alias("gdp_m_kes"), money("total_revenue_m_kes").alias("revenue_m_kes"),
        F.col("tax_to_gdp_ratio_percent").alias("tax_to_gdp_pct"))


def taxpayer_registrations(spark, base):
    customers = read_table(spark, base, "customer_records")
    return economy.registrations_summary(customers.withColumnRenamed("registered_on", "registration_date"))


# Shares of gross domestic product by industry, in percent: rounded figures of the national accounts, to be replaced each year.
INDUSTRY_SHARES = {
    "Agriculture": 21.2, "Mining": 0.9, "Manufacturing": 7.8, "Construction": 7.1, "Retail Trade": 7.9, "Transport": 9.7,
    "Accommodation": 1.1, "Information Technology": 2.3, "Finance": 7.7, "Real Estate": 8.4, "Education": 4.2, "Health": 2.1}
VAT_HEADS = ("vat_domestic", "vat_imports")


def vat_gap(spark, base, gdp_m_kes: dict[int, float] = GDP_M_KES, shares: dict[str, float] = INDUSTRY_SHARES, rate: float = 0.16):
    """Per industry and year: VAT due on its value added, what its registered taxpayers paid, the
    gap, and how the share collected moved since the year before. Only years with twelve months of
    collections count, as value added is yearly."""
    value_added = spark.createDataFrame([(y, s, round(v * p / 100, 2)) for y, v in gdp_m_kes.items() for s, p in shares.items()],
                                        "year int, sector string, sector_gdp_m_kes double").withColumn("sector_gdp_m_kes", money("sector_gdp_m_kes"))
    collected = X.latest_collections(read_table(spark, base, "tax_collections")).where(F.col("tax_head").isin(*VAT_HEADS))
    vat = (collected.groupBy("year").agg(money(F.sum("actual_m_kes")).alias("collected"), F.countDistinct("month").alias("months"))
           .where("months = 12").drop("months"))
    paid = economy.industry_vat(read_table(spark, base, "customer_records"), vat, value_added)
    gaps = economy.vat_efficiency_trend(economy.vat_gap(paid, rate))
    return gaps.select(
        "sector", "year", F.col("sector_gdp_m_kes").alias("value_added_m_kes"), money("theoretical_vat_m_kes").alias("potential_vat_m_kes"),
        F.col("actual_vat_m_kes").alias("paid_vat_m_kes"), money("vat_gap_m_kes").alias("gap_m_kes"), F.col("c_efficiency_ratio").alias("efficiency"),
        F.round(F.col("c_efficiency_ratio") - F.col("prev_year_efficiency"), 4).alias("efficiency_change"))


SNAPSHOT_MARTS = {"revenue_by_tax_head": revenue_by_tax_head, "target_vs_actual": target_vs_actual, "duty_collection": duty_collection,
                  "trade_by_hs_code": trade_by_hs_code, "taxpayer_registrations": taxpayer_registrations}


def fiscal_snapshots(spark, base):
    """Export the marts that the tax and customs dashboards read as text snapshots, load each as a
    dashboard without its mart does, and tell whether all rows came back."""
    root, checks = new_location(spark, "snapshots/fiscal"), []
    for name, mart in SNAPSHOT_MARTS.items():
        rows = written(mart(spark, base), name)
        loaded = table_scan_with_fallback(spark, f"{root}/missing/{name}", export_snapshot(rows, f"{root}/{name}"), rows.schema)
        checks.append(same_rows(rows, loaded).select(F.lit(name).alias("mart"), "row_count", "restored"))
    return reduce(DataFrame.unionByName, checks)
