"""Session settings the library relies on, and the shared storage root for written tables."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings a job sets only when the cluster left them unset.
_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the session to UTC and switch on adaptive execution.

    All tables store UTC instants, and every calendar column (date, hour,
    weekday, month) is defined in UTC, so the session time zone must be UTC.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    for key, value in _DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def storage_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and written tables.

    Taken from ``spark.checkpoint.dir``, which on a cluster names shared
    storage every executor can reach. Only a local session without that
    setting gets a fresh private folder, which is then recorded in the session.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running pesaflow jobs")
    root = tempfile.mkdtemp(prefix="pesaflow-")
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(os.path.join(root, "rdd"))
    return root


def new_location(spark: SparkSession, name: str) -> str:
    """A fresh, never reused folder under the storage root for one run of a job."""
    return f"{storage_root(spark)}/{name}/{uuid.uuid4().hex}"
