"""Payment staging and per-customer ordering, checked on built rows and by brute force."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from pesaflow.operators import payments as P
from pesaflow.plans import payments as jobs
from pesaflow.sources.tables import SCHEMAS, read_table

UTC = dt.timezone.utc


def _events(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["payment_events"])


def _ts(h, m=0, s=0, us=0):
    return dt.datetime(2024, 3, 1, h, m, s, us, tzinfo=UTC)


def test_first_delivery_wins_and_only_confirmations_stage(spark):
    # Made-up messages for the test: a redelivery, a b2c result and one without phone.
    payload = '{"TransID":"T1","BillRefNumber":"acc1","MSISDN":"0712345678"}'
    rows = [
        (1, _ts(10), "c2b_api", None, "T1", "0712 345 678", 100, "880100", _ts(9), payload),
        (2, _ts(11), "replay", None, "T1", "0712345678", 100, "880100", _ts(9), payload),
        (3, _ts(12), "b2c_api", "b2c_result", "T2", "254700000001", 50, "880100", _ts(9), "{}"),
        (4, _ts(13), "c2b_api", None, "T3", None, 70, "880100", _ts(9), "not json"),
    ]
    ev = _events(spark, [(a, b, c, d, e, f, None if g is None else __import__("decimal").Decimal(g), h, i, j)
                         for a, b, c, d, e, f, g, h, i, j in rows])
    staged = P.staged_from_events(ev).collect()
    assert [r.transaction_id for r in staged] == ["T1"]
    assert staged[0].phone == "254712345678"
    assert staged[0].account_reference == "acc1"
    ingested = {r.transaction_id: r for r in P.ingested_payments(ev).collect()}
    assert ingested["T1"].received_at == _ts(10).replace(tzinfo=None)
    assert ingested["T3"].event_type == "c2b_confirmation"


def test_payment_sequence_matches_brute_force(spark, odd_dir):
    got = jobs.payment_sequence(spark, odd_dir).toPandas()
    staged = jobs.staged(spark, odd_dir).select("transaction_id", "phone", "transaction_time").toPandas()
    staged["_t"] = staged["transaction_time"].isna()
    staged = staged.sort_values(["phone", "_t", "transaction_time", "transaction_id"])
    staged["seq"] = staged.groupby("phone").cumcount() + 1
    merged = got.merge(staged[["transaction_id", "seq"]], on="transaction_id", suffixes=("", "_bf"))
    assert len(merged) == len(got) == len(staged)
    assert (merged["seq"] == merged["seq_bf"]).all()


def test_daily_mart_counts_every_staged_payment(spark, odd_dir):
    staged = jobs.staged(spark, odd_dir)
    mart = P.daily_customer_payments(staged)
    assert mart.agg(F.sum("payments")).first()[0] == staged.count()


def test_customer_concentration_median(spark, sf_small):
    staged = jobs.staged(spark, sf_small)
    totals = pd.Series([float(r.total) for r in P.customer_totals(staged).collect()])
    got = P.customer_concentration(staged).first()
    assert got.customers == len(totals)
    assert abs(got.median_value - float(np.median(totals))) < 1e-6


def test_approx_daily_payers_within_bound(spark, data_root):
    import os
    base = os.path.join(data_root, "sf0.01")
    approx = jobs.approx_daily_payers(spark, base)
    exact = (jobs.staged(spark, base).where(F.col("payment_date").isNotNull())
             .groupBy("payment_date", "short_code").agg(F.countDistinct("phone").alias("exact")))
    j = approx.join(exact, ["payment_date", "short_code"]).toPandas()
    assert len(j) == approx.count()
    rel = (j["payers"] - j["exact"]).abs() / j["exact"]
    assert (rel <= 0.05).mean() >= 0.95
    assert (j["payers"] <= j["payments"] * 1.05 + 1).all()


def test_find_payments_by_phone_id_and_date(spark, sf_small):
    from pesaflow.operators.payments import find_payments, staged_from_events
    events = read_table(spark, sf_small, "payment_events")
    staged = staged_from_events(events).collect()
    one = next(r for r in staged if r.phone.startswith("2547") and r.payment_date)
    local = "0" + one.phone[3:6] + " " + one.phone[6:]
    found = [r.transaction_id for r in find_payments(events, phone=local).collect()]
    assert sorted(found) == sorted(r.transaction_id for r in staged if r.phone == one.phone)
    assert [r.phone for r in find_payments(events, transaction_id=one.transaction_id).collect()] == [one.phone]
    day = find_payments(events, first_date=one.payment_date, last_date=one.payment_date).collect()
    assert len(day) == sum(r.payment_date == one.payment_date for r in staged)
    assert [r.transaction_time for r in day] == sorted((r.transaction_time for r in day), reverse=True)
    assert find_payments(events, transaction_id="none such").count() == 0
