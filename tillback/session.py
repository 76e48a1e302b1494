"""SparkSession setup with the recommended configuration. The jobs also run on any other session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_SPARK_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Above 2,000 partitions Spark reports average block sizes, which would hide data skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Recording a Python call site for every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def is_skew_join_enabled(spark: SparkSession) -> bool:
    """Return whether AQE can detect and split skewed join partitions in this session."""
    conf_keys = ("spark.sql.adaptive.enabled", "spark.sql.adaptive.skewJoin.enabled")
    return all(spark.conf.get(key).lower() == "true" for key in conf_keys) and (
        get_shuffle_partitions(spark) <= 2000
        or float(spark.conf.get("spark.shuffle.accurateBlockSkewedFactor", "-1")) > 0
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def build_session(
    master: str | None = None, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Omit ``master`` when running under spark-submit."""
    conf = {**RECOMMENDED_SPARK_CONF, **(options or {})}
    builder = SparkSession.builder.appName("tillback").config(map=conf)
    if master is not None:
        builder = builder.master(master)
    return builder.getOrCreate()
