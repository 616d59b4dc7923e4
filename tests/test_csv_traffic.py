"""Test that reading a submission does not shuffle its rows. The IDs are synthetic."""

from tests.shop import collect_sorted_rows
from tests.traffic import measure_shuffle_bytes
from tillwise.sources.outputs import read_submission, write_submission


def test_rows_are_numbered_without_being_shuffled(spark, settings, tmp_path):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    n, rows = 10_000, []
    predictions_df = spark.range(n).selectExpr(
        "id AS seq", "sha2(string(id), 256) AS customer_id", "string(id) AS prediction"
    )
    write_submission(predictions_df, str(tmp_path))
    assert (
        measure_shuffle_bytes(
            spark, lambda: rows.extend(read_submission(spark, str(tmp_path)).collect())
        )
        < 2 * n
    )
    assert sorted(
        (row.seq, row.customer_id, row.prediction) for row in rows
    ) == collect_sorted_rows(predictions_df)
