"""Test that wide (wholesale) account lookups are limited to pairs that can still reach the top k."""

from tests.shop import collect_sorted_rows
from tillwise.operators import circles
from tillwise.operators.companions import top_companions
from tillwise.operators.pairing import Routing


def test_complete_scores_are_pruned_to_top_k_before_wide_account_lookup(
    spark, monkeypatch
):
    retail_df = spark.range(3000).selectExpr(
        "1 + id div 5 AS customer_key", "pmod(xxhash64(id), 200) AS article_id"
    )
    purchases_df = retail_df.union(spark.range(100).selectExpr("0L", "id"))
    lookup_inputs, original_lookup = [], circles._ask
    monkeypatch.setattr(
        circles,
        "_ask",
        lambda scores, *args: lookup_inputs.append(scores)
        or original_lookup(scores, *args),
    )

    actual_df = top_companions(purchases_df, 3, Routing(partners_per_row=6))
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(
        top_companions(purchases_df, 3)
    )
    assert (
        max(
            n
            for _, n in lookup_inputs[0]
            .filter("circle IS NULL")
            .groupBy("item")
            .count()
            .collect()
        )
        == 3
    )
