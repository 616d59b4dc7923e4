"""Tests that each row is routed to all of its target tasks but written to the shuffle only once per task group."""

import pytest
from pyspark.sql.functions import expr, lit, spark_partition_id

from tests.shop import make_df, collect_sorted_rows
from tests.traffic import measure_shuffle_bytes
from tillwise.operators.teams import TASK_GROUP_SIZE, apply_in_task_groups


def test_each_task_receives_exactly_its_assigned_rows(spark):
    assignments = [([0], 10), ([0, 1, 2, 3], 11), ([3, 1], 12), ([4, 5], 13), ([5], 14)]
    df = make_df(spark, assignments, "task array<int>, value int")
    actual = collect_sorted_rows(
        apply_in_task_groups(df, "task", 6, lambda task_df: task_df).withColumn(
            "partition", spark_partition_id()
        )
    )
    assert [row[:2] for row in actual] == sorted(
        (task, value) for tasks, value in assignments for task in tasks
    )
    assert (
        len({(task, partition) for task, _, partition in actual})
        == len({row[2] for row in actual})
        == 6
    )


@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_rows_are_shuffled_once_per_task_group(spark, settings, adaptive):
    settings({"spark.sql.adaptive.enabled": adaptive})

    def get_shuffle_bytes(n_tasks: int) -> int:
        df = spark.range(5000).select(
            lit(list(range(n_tasks))).alias("task"), expr("sha2(string(id), 512) v")
        )
        return measure_shuffle_bytes(
            spark,
            apply_in_task_groups(df, "task", n_tasks, lambda task_df: task_df).collect,
        )

    assert get_shuffle_bytes(TASK_GROUP_SIZE) < 1.1 * get_shuffle_bytes(1)
