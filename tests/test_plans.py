"""Query plan tests for predicate pushdown, column pruning and skew handling."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.comparing import get_data_dir
from tillback.operators.relational import lookup_join
from tillback.operators.timeline import next_event
from tillback.queries import abandonment, audience, reports
from tillback.session import is_skew_join_enabled

# Simulate large data with a few thousand rows: disable broadcast joins and lower the skew thresholds.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1000",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1000",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.maxMetadataStringLength": "2000",
}


@pytest.fixture(autouse=True)
def as_if_large(configure):
    configure(LARGE_DATA_CONF)


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def make_skewed_df(spark):
    return spark.range(0, 40_000, numPartitions=8).selectExpr(
        "id",
        "if(id % 2 = 0, 17, id) AS key",
        "TIMESTAMP_NTZ '2024-01-01' + id * INTERVAL '1' MINUTE AS time",
    )


def largest_partition_share(df):
    partition_sizes = (
        df.select(F.spark_partition_id().alias("task")).toPandas().value_counts()
    )
    return partition_sizes.max() / partition_sizes.sum()


def test_audience_pushes_down_filters_and_aggregates_before_shuffle(spark):
    plan = get_executed_plan(audience.abandoned_carts(spark, get_data_dir("sf0.001")))
    for pushed_filter in (
        "GreaterThanOrEqual(date_add",
        "LessThanOrEqual(date_upd",
        "In(id_shop",
    ):
        assert pushed_filter in plan
    assert "ReadSchema: struct<id_cart:bigint>" in plan
    assert "ReadSchema: struct<id_email_type:bigint,id_cart:bigint>" in plan
    assert "partial_max" in plan and "Window" not in plan and "Broadcast" not in plan


def test_conversion_report_pushes_down_filters(spark):
    plan = get_executed_plan(reports.conversion_report(spark, get_data_dir("sf0.001")))
    assert "GreaterThanOrEqual(date_add" in plan
    assert "EqualTo(valid,true)" in plan and "GreaterThan(id_cart_rule" in plan


def test_top_n_applies_window_group_limit_before_shuffle(spark):
    plan = get_executed_plan(
        abandonment.top_abandoned_products(spark, get_data_dir("sf0.001"))
    )
    assert "row_number(), 20, Partial" in plan


def test_lookup_join_splits_hot_key_when_lookup_is_aggregated(spark):
    skewed_df = make_skewed_df(spark)
    counts_df = skewed_df.groupBy("key").count()
    assert (
        largest_partition_share(skewed_df.join(counts_df, "key").where("count > 0"))
        > 0.5
    )
    assert (
        largest_partition_share(
            lookup_join(skewed_df, counts_df, "key").where("count + id > 0")
        )
        < 0.2
    )


def test_lookup_join_splits_hot_key_when_followed_by_aggregation(spark):
    lookup_df = spark.range(40_000).selectExpr("id AS key", "id AS value")
    totals_df = (
        lookup_join(make_skewed_df(spark), lookup_df, "key")
        .groupBy("key")
        .sum("id", "value")
    )
    totals_df.collect()
    assert "skew=true" in get_executed_plan(totals_df)


def test_recommended_session_enables_skew_join_with_many_shuffle_partitions(
    spark, configure
):
    configure({"spark.sql.shuffle.partitions": "5000"})
    assert is_skew_join_enabled(spark)


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_lookup_join_salts_hot_keys_when_skew_join_is_disabled(spark, configure, how):
    configure(
        {
            "spark.sql.adaptive.skewJoin.enabled": "false",
            "spark.sql.shuffle.partitions": 40,
        }
    )
    skewed_df = spark.range(9000, numPartitions=20).selectExpr(
        "id", "array(17, NULL, id)[id % 3] key"
    )
    lookup_df = spark.range(1, 9000, 2).selectExpr("int(id) AS key", "-id AS value")
    joined_df = lookup_join(skewed_df, lookup_df, "key", how)
    assert Counter(joined_df.collect()) == Counter(
        skewed_df.join(lookup_df, "key", how).collect()
    )
    assert largest_partition_share(joined_df) < 0.2


@pytest.mark.parametrize(
    "time", ["time", "TIMESTAMP_NTZ '2024-01-02'"], ids=["spread", "at once"]
)
def test_next_event_splits_hot_key_across_partitions(spark, time):
    skewed_df = make_skewed_df(spark).withColumn("time", F.expr(time))
    events_df = skewed_df.selectExpr("key", "time AS happened")
    matched_df = next_event(
        skewed_df, events_df, "key", "time", "happened", same_time=True
    )
    assert (
        largest_partition_share(matched_df.where("happened IS NOT NULL OR id < 0"))
        < 0.2
    )
