"""Tests that skew-handling operators match their naive equivalents and spread hot keys across tasks."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_from_unix_date,
    desc,
    row_number,
    spark_partition_id,
    when,
    xxhash64,
)

from tests.shop import collect_sorted_rows
from tillwise.operators import joins, ordering
from tillwise.operators.history import (
    attach_last_purchase,
    rank_history,
    get_top_history,
)
from tillwise.operators.ordering import rank_all, with_running_totals, top_k


def final_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def skewed(spark):
    """Return 3,000 rows, where half share one hot key and another sixth have a null key."""
    id_col = col("id")
    key = when(id_col % 2 == 0, 50).when(id_col % 3 > 0, id_col % 101)
    return spark.range(0, 3000, 1, 6).select(
        key.alias("key"), (id_col * 7919 % 3001).alias("place"), id_col
    )


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_running_totals_carry_across_partitions(skewed, settings, monkeypatch, keys):
    monkeypatch.setattr(ordering, "MAX_GROUP_ROWS", 100)
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "13",
        }
    )
    window = Window.partitionBy(*keys)
    expected_df = skewed.withColumns(
        {
            "sum": F.sum("id").over(window.orderBy(desc("place"))),
            "total_sum": F.sum("id").over(window),
        }
    )
    assert collect_sorted_rows(
        with_running_totals(skewed, keys, [desc("place")], {"sum": "id"})
    ) == collect_sorted_rows(expected_df)

    ranked_df = skewed.withColumn("rank", row_number().over(window.orderBy("place")))
    assert collect_sorted_rows(
        rank_all(skewed, keys, ["place"])
    ) == collect_sorted_rows(ranked_df)


def test_top_k_applies_group_limit_before_shuffle(skewed):
    assert "row_number(), 3, Partial" in final_plan(
        top_k(skewed, ["key"], ["place"], 3)
    )


@pytest.fixture
def hot_purchases(spark, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    return spark.range(0, 60_000, 1, 8).select(
        when(col("id") % 3 == 0, 0).otherwise(col("id") % 1000).alias("customer_key"),
        xxhash64("id").alias("article_id"),
        date_from_unix_date((col("id") % 700).cast("int")).alias("t_dat"),
    )


@pytest.mark.parametrize(
    "late_broadcast_limit, join", [("-1", "skew=true"), ("100k", "Inner, BuildRight")]
)
def test_hot_key_is_split_when_joined_to_its_own_aggregate(
    hot_purchases, settings, late_broadcast_limit, join
):
    """The second threshold lets AQE broadcast only the aggregate, after the purchases are shuffled by customer."""
    settings({"spark.sql.adaptive.autoBroadcastJoinThreshold": late_broadcast_limit})
    joined_df = attach_last_purchase(hot_purchases).withColumn(
        "task", spark_partition_id()
    )
    task_counts_df = joined_df.groupBy("customer_key", "task").agg(
        count("*").alias("n"), F.max("article_id")
    )
    assert max(row.n for row in task_counts_df.collect()) < 20_000 / 4
    assert join in final_plan(task_counts_df)


def test_lookup_is_broadcast_only_within_row_limit(hot_purchases, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 10)
    for n_rows in (10, 11):
        lookup_df = joins.broadcast_if_small(
            hot_purchases.sparkSession.range(n_rows).toDF("customer_key")
        )
        assert (
            "Broadcast"
            in final_plan(joins.join_lookup(hot_purchases, lookup_df, "customer_key"))
        ) == (n_rows == 10)


def test_history_uses_skew_handling_only_for_oversized_groups(
    hot_purchases, monkeypatch
):
    purchases_df = hot_purchases.withColumn("seq", col("article_id"))
    expected = collect_sorted_rows(rank_history(purchases_df))
    assert (
        final_plan(get_top_history(purchases_df, 12))
        .partition("Initial Plan")[0]
        .count("Exchange")
        == 1
    )

    monkeypatch.setattr(ordering, "MAX_GROUP_ROWS", 1000)
    assert collect_sorted_rows(rank_history(purchases_df)) == expected
    oversized_df = ordering.transform_by_group_size(
        purchases_df, ["customer_key"], lambda df: df.limit(0), lambda df: df
    )
    assert collect_sorted_rows(oversized_df.groupBy("customer_key").count()) == [
        (0, 20_040)
    ]
