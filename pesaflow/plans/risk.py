"""Risk and fraud jobs: rule scores, baselines, anomalies, features and models."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from pesaflow.operators import ml as M
from pesaflow.operators import payments as P
from pesaflow.operators import risk as R
from pesaflow.plans.payments import staged
from pesaflow.session import new_location
from pesaflow.sources.sinks import exists
from pesaflow.sources.tables import read_table


def customer_fraud_score(spark, base):
    return R.customer_fraud_score(staged(spark, base))


def velocity_alerts(spark, base):
    return R.velocity_alerts(staged(spark, base))


def customer_baseline(spark, base):
    return R.customer_baseline(staged(spark, base))


def baseline_deviation(spark, base):
    return R.baseline_deviation(customer_baseline(spark, base))


def risk_buckets(spark, base):
    st = staged(spark, base)
    return R.risk_buckets(st, P.payment_sequence(st))


def review_queue(spark, base):
    return R.review_queue(risk_buckets(spark, base))


def amount_anomalies(spark, base):
    return R.amount_anomalies(staged(spark, base))


def customer_value_score(spark, base):
    return R.customer_value_score(staged(spark, base))


def fraud_features(spark, base):
    return R.fraud_features(staged(spark, base))


def customer_segments(spark, base):
    return M.customer_segments(staged(spark, base))


def isolation_scores(spark, base):
    return M.isolation_scores(fraud_features(spark, base))


def _labelled(spark: SparkSession, base: str) -> DataFrame:
    raw = M.labelled_transfers(read_table(spark, base, "wallet_transfers"))
    return raw.select("txn_id", "ts", "sender_id", "amount", "sim_swap_days", "label")


# Saved classifier per (application, table folder): scoring jobs in the same
# application use the model the training job saved instead of fitting another.
_SAVED_MODELS: dict[tuple[str, str], str] = {}


def train_and_save(spark: SparkSession, base: str) -> tuple[str, DataFrame]:
    """Fit the fraud classifier, save it under the storage root and return (path, report)."""
    model, report = M.train_fraud_classifier(_labelled(spark, base))
    path = new_location(spark, "models/fraud_gbt")
    model.write().overwrite().save(path)
    _SAVED_MODELS[(spark.sparkContext.applicationId, base)] = path
    return path, report


def saved_model_path(spark: SparkSession, base: str) -> str:
    """The classifier saved for these tables in this application, trained now if there is none."""
    path = _SAVED_MODELS.get((spark.sparkContext.applicationId, base))
    if path is None or not exists(spark, path):
        path, _ = train_and_save(spark, base)
    return path


def fraud_classifier_training(spark, base):
    return train_and_save(spark, base)[1]


def fraud_scoring(spark, base, model_path: str | None = None):
    """Score every distinct transfer with a saved classifier (the one saved for these
    tables, trained now if there is none)."""
    model = PipelineModel.load(model_path or saved_model_path(spark, base))
    clean = read_table(spark, base, "wallet_transfers").dropDuplicates(["txn_id"])
    feats = M.transfer_features(clean.withColumn("label", clean["is_fraud"].cast("double")))
    return M.score_transfers(model, feats)


def fraud_ensemble(spark, base):
    """Isolation forest, random forest and the saved boosted-tree classifier vote on each payment."""
    st = staged(spark, base)
    gbt = PipelineModel.load(saved_model_path(spark, base))
    return M.fraud_ensemble(st, R.fraud_features(st), _labelled(spark, base), gbt=gbt)


def suspicious_senders(spark, base):
    """Senders with most classifier fraud calls, scored with the saved classifier."""
    clean = read_table(spark, base, "wallet_transfers").dropDuplicates(["txn_id"])
    return M.suspicious_senders(fraud_scoring(spark, base), clean)
