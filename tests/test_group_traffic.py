"""Articles with no incoming edges are not shuffled in every connected-components iteration."""

from tests.traffic import measure_shuffle_bytes
from tillwise.operators.graph import find_connected_components


def test_leaf_articles_are_labelled_once(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    chain = spark.range(16).selectExpr("id AS article_id", "id + 1 AS companion_id")
    pairs = chain.union(spark.range(100, 40_100).selectExpr("id", "id % 17"))
    labels = []
    baseline_bytes = measure_shuffle_bytes(
        spark, pairs.repartition("article_id").toArrow
    )
    assert (
        measure_shuffle_bytes(
            spark, lambda: labels.extend(find_connected_components(pairs).collect())
        )
        < 3 * baseline_bytes
    )
    assert [row.label for row in labels] == [16] * 40_016
