"""Models: held-out quality of the fraud classifier, the lift of its fraud calls, and
properties of the isolation forest and the customer segments."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from pesaflow.operators import forecast
from pesaflow.plans import payments
from pesaflow.plans import risk as jobs
from pesaflow.sources.tables import read_table


@pytest.fixture(scope="module")
def sf_mid(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


def test_classifier_report_and_scoring_lift(spark, sf_mid):
    report = jobs.fraud_classifier_training(spark, sf_mid).collect()[0]
    labelled = (read_table(spark, sf_mid, "wallet_transfers").dropDuplicates(["txn_id"])
                .where(F.col("is_fraud").isNotNull()))
    assert report.train_rows + report.test_rows == labelled.count()
    assert report.auc >= 0.65
    scored = jobs.fraud_scoring(spark, sf_mid).join(labelled.select("txn_id", "is_fraud"), "txn_id")
    base_rate = scored.agg(F.avg("is_fraud")).collect()[0][0]
    called = scored.where("is_fraud_pred")
    if called.count():
        assert called.agg(F.avg("is_fraud")).collect()[0][0] >= 3 * base_rate
    reasons = {x for r in scored.select("reasons").collect() for x in r.reasons}
    assert reasons <= {"high_velocity", "sim_swap", "high_confidence"}


def test_isolation_scores_flag_the_top_share(spark, sf_small):
    got = jobs.isolation_scores(spark, sf_small)
    n = got.count()
    flagged = got.where("is_anomaly").count()
    assert n == jobs.fraud_features(spark, sf_small).count()
    assert 0.02 * n <= flagged <= 0.08 * n
    lo, hi = got.agg(F.min("anomaly_score"), F.max("anomaly_score")).collect()[0]
    assert 0 < lo <= hi < 1
    cut = got.where("is_anomaly").agg(F.min("anomaly_score")).collect()[0][0]
    assert got.where(~F.col("is_anomaly") & (F.col("anomaly_score") >= cut)).count() == 0


def test_segments_are_named_by_value(spark, sf_small):
    seg = jobs.customer_segments(spark, sf_small)
    per = seg.groupBy("segment").agg(F.avg("total").alias("t")).collect()
    names = [r.segment for r in sorted(per, key=lambda r: -r.t)]
    order = ["Premium", "High Value", "Regular", "Occasional", "Dormant"]
    assert names == [n for n in order if n in names]
    assert seg.count() == seg.select("phone").distinct().count()


def test_standardized_features_have_zero_mean_unit_deviation(spark, sf_small):
    from pesaflow.plans import credit
    got = credit.standardized_features(spark, sf_small)
    stats = got.agg(F.avg("lag_1").alias("m"), F.stddev_samp("lag_1").alias("s"),
                    F.avg("y").alias("y_mean")).collect()[0]
    raw = credit.feature_table(spark, sf_small).agg(F.avg("y")).collect()[0][0]
    assert abs(stats.m) < 1e-9 and abs(stats.s - 1) < 1e-6
    assert abs(stats.y_mean - raw) < 1e-6 * max(1.0, abs(raw))


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_forecasts_on_held_out_days(spark, data_root, folder):
    """Ridge forecasts err less than the repeated week, and about 90% of the days lie within their intervals."""
    series = forecast.short_code_series(payments.stage_payments(spark, os.path.join(data_root, folder)))
    last = Window.partitionBy("short_code")
    long = series.withColumn("left", F.date_diff(F.max("ds").over(last), "ds")).withColumn("days", F.count("*").over(last)).where("days >= 90")
    error = repeated = 0.0
    for _, days in long.toPandas().sort_values("ds").groupby("short_code"):
        y = days["y"].to_numpy(float)
        known, later = y[:-30], y[-30:]
        got = forecast.ridge_recursive(known, 30)
        assert known.min() <= got.min() and got.max() <= known.max()
        error += ((got - later) ** 2).sum()
        repeated += ((np.resize(known[-7:], 30) - later) ** 2).sum()
    assert 0 < error < repeated
    intervals = forecast.forecast_intervals(long.where("left >= 30").select("short_code", "ds", "y"))
    held_out = intervals.join(long.where("left < 30"), ["short_code", "ds"])
    assert 0.85 <= held_out.agg(F.avg(F.col("y").between(F.col("lower"), F.col("upper")).cast("int"))).first()[0] <= 0.95
