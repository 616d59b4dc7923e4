"""Test that one long chain does not cause completed chains to be reshuffled."""

from tests.traffic import measure_shuffle_bytes
from tillwise.operators.graph import build_companion_chains


def test_completed_chains_are_not_reshuffled(spark):
    mutual_pairs_df = spark.range(20_000).selectExpr(
        "id AS article_id", "id ^ 1 AS companion_id"
    )
    with_long_chain_df = mutual_pairs_df.union(
        spark.range(-40, -8).selectExpr("id", "id + 1")
    )
    baseline_bytes = measure_shuffle_bytes(
        spark, lambda: build_companion_chains(mutual_pairs_df)
    )
    assert (
        measure_shuffle_bytes(spark, lambda: build_companion_chains(with_long_chain_df))
        < 1.2 * baseline_bytes
    )
