"""Building recommendation lists avoids redundant shuffles of purchases, candidates and customer ids."""

from datetime import date

import pytest

from tests.shop import collect_sorted_rows
from tests.traffic import measure_shuffle_bytes
from tillwise.operators import history, ordering, recommend
from tillwise.operators.companions import companion_pairs
from tillwise.plans import recommender_steps
from tillwise.plans.companions import SavedPairs
from tillwise.plans.recommendations import recommend_distinct

N = 40_000


@pytest.fixture(autouse=True)
def large_tables(settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})


def make_purchases_df(spark, n_rows: int, n_customers: int):
    return spark.range(0, n_rows, 1, 4).selectExpr(
        "id AS seq",
        "date_from_unix_date(int(18500 + id % 20)) AS t_dat",
        f"sha2(string(pmod(hash(id), {n_customers})), 256) AS customer_id",
        "1 + pmod(xxhash64(id), 20) AS article_id",
    )


def make_audience_df(spark, n_rows: int, n_customers: int):
    return spark.range(0, n_rows, 1, 4).selectExpr(
        "id AS seq", f"sha2(string(id % {n_customers}), 256) AS customer_id"
    )


def stored(data_dir, **tables) -> str:
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def baseline_shuffle_bytes(df, key: str = "customer_key") -> int:
    return measure_shuffle_bytes(df.sparkSession, df.repartition(key).toArrow)


def test_recommend_distinct_shuffles_audience_ids_once(spark, tmp_path):
    audience = make_audience_df(spark, N + 10, N)
    results = []
    data_dir = stored(
        tmp_path, purchases=make_purchases_df(spark, 200, 10), audience=audience
    )
    shuffle_bytes = measure_shuffle_bytes(
        spark,
        lambda: results.append(
            recommend_distinct(spark, data_dir, date(2020, 1, 1)).toArrow()
        ),
    )
    assert shuffle_bytes < 1.5 * baseline_shuffle_bytes(
        audience.drop("seq"), "customer_id"
    )
    assert len(results[0]) == 12 * N


def job_shuffle_ratio(job, spark, tmp_dir) -> float:
    """Return the job's shuffle bytes relative to repartitioning the purchases by customer once."""
    purchases = make_purchases_df(spark, N, 50)
    data_dir = stored(
        tmp_dir, purchases=purchases, audience=make_audience_df(spark, 50, 50)
    )
    baseline_bytes = baseline_shuffle_bytes(
        history.with_customer_key(purchases).drop("customer_id")
    )
    return (
        measure_shuffle_bytes(spark, lambda: job(spark, data_dir).toArrow())
        / baseline_bytes
    )


def test_history_and_mining_share_one_shuffle_of_the_purchases(spark, tmp_path):
    assert job_shuffle_ratio(recommender_steps.recommend, spark, tmp_path) < 1.35


@pytest.mark.parametrize("group_rows", [500, 10_000])
def test_shared_shuffle_does_not_change_recommendations(spark, monkeypatch, group_rows):
    """One customer has a third of the rows, and some dates and article ids are null."""
    purchases = spark.range(0, 3000, 1, 4).selectExpr(
        "id AS seq",
        "if(id % 3 = 0, 0, id % 200) AS customer_key",
        "if(id % 11 = 0, NULL, pmod(xxhash64(id), 30)) AS article_id",
        "if(id % 7 = 0, NULL, date_from_unix_date(pmod(hash(id), 20))) AS t_dat",
    )
    expected = collect_sorted_rows(
        recommend.build_personal_lists(purchases, companion_pairs(purchases), k=5)
    )
    monkeypatch.setattr(ordering, "MAX_GROUP_ROWS", group_rows)
    assert (
        collect_sorted_rows(recommend.build_personal_lists(purchases, k=5)) == expected
    )


def test_mining_unsaved_pairs_shares_the_shuffle(spark, tmp_path):
    assert job_shuffle_ratio(recommender_steps.join_audience, spark, tmp_path) < 1.35
    assert SavedPairs(spark, str(tmp_path)).exists()
    saved_pairs = recommender_steps.load_pairs(spark, str(tmp_path))
    assert collect_sorted_rows(saved_pairs) == collect_sorted_rows(
        companion_pairs(make_purchases_df(spark, N, 50))
    )


def test_skewed_customer_is_aggregated_map_side(spark, monkeypatch):
    monkeypatch.setattr(ordering, "MAX_GROUP_ROWS", N // 10)
    purchases = history.with_customer_key(make_purchases_df(spark, N, 1))
    audience = make_audience_df(spark, 2, 2)

    def collect_exposure() -> None:
        recommend.compute_exposure(
            recommend.recommend(purchases, audience), audience
        ).collect()

    assert measure_shuffle_bytes(
        spark, collect_exposure
    ) < 0.25 * baseline_shuffle_bytes(purchases.drop("customer_id"))


def test_candidates_are_merged_and_ranked_in_one_shuffle(spark, monkeypatch):
    all_candidates = spark.range(0, N, 1, 4).selectExpr(
        "if(id % 10 = 0, 0, xxhash64(id % 2000)) AS customer_key",
        "pmod(xxhash64(id), 500) AS article_id",
        "1 + id % 3 AS product_count",
        "date_from_unix_date(int(id % 7)) AS t_dat",
        "id AS seq",
    )

    def merge_candidates():
        return recommend.union_candidates(
            all_candidates.filter(f"seq < {N // 2}"),
            all_candidates.filter(f"seq >= {N // 2}"),
        )

    merged_rows = []
    assert measure_shuffle_bytes(
        spark, lambda: merged_rows.extend(merge_candidates().collect())
    ) < 1.3 * baseline_shuffle_bytes(all_candidates)
    monkeypatch.setattr(ordering, "MAX_GROUP_ROWS", 400)
    assert collect_sorted_rows(merge_candidates()) == sorted(merged_rows)
