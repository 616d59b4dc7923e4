from datetime import date, timedelta

import pytest

from tests.faults import stopping_at
from tests.shop import (
    LAST_DAY,
    bought,
    csv_line,
    customer,
    make_df,
    edge_case_tables,
    read_rows,
    collect_sorted_rows,
    write_tables,
)
from tillwise.defaults import LAST_WEEK_START
from tillwise.functions.dates import WEEK
from tillwise.models.linear import LinearModel
from tillwise.operators.companions import companion_pairs
from tillwise.operators.deliveries import get_latest_week_start
from tillwise.operators.recommend import recommend
from tillwise.plans.release import Ranker, ReleasePipeline, weekly_release
from tillwise.session import run_concurrently
from tillwise.sources.outputs import read_submission
from tillwise.sources.store import Table
from tillwise.sources.tables import read_table


def find_commit_markers(root_dir):
    return set(root_dir.rglob("_commit.json"))


def test_release_resumes_after_failure_and_publishes_best_recommendations(
    spark, odd_shop, tmp_path
):
    with stopping_at("release/comparison"):
        weekly_release(spark, odd_shop, str(tmp_path))
    assert not Table(spark, f"{tmp_path}/submission").exists()
    markers_before_restart = find_commit_markers(tmp_path)

    recommendations = (
        weekly_release(spark, odd_shop, str(tmp_path)).orderBy("seq").collect()
    )
    newly_committed_tables = {
        marker.parent.parent
        for marker in find_commit_markers(tmp_path) - markers_before_restart
    }
    assert newly_committed_tables.isdisjoint(
        marker.parent.parent for marker in markers_before_restart
    )

    updates = sorted(
        read_rows(odd_shop, "customer_updates"),
        key=lambda row: (row["changed_at"], row["update_id"]),
    )
    is_deleted = {row["customer_id"]: row["is_deleted"] for row in updates}
    audience = [row["customer_id"] for row in read_rows(odd_shop, "audience")]
    remaining_ids = [
        customer_id for customer_id in audience if not is_deleted.get(customer_id)
    ]
    assert [row.customer_id for row in recommendations] == remaining_ids != audience
    assert (
        "section_orders_60d"
        in LinearModel.from_table(
            Table(spark, f"{tmp_path}/release/ranker").read()
        ).weights
    )
    assert all(len(row.prediction.split(" ")) == 12 for row in recommendations)
    assert recommendations[0].recommender == (
        "learned"
        if recommendations[0].learned_map12 > recommendations[0].rules_map12
        else "rules"
    )
    published = collect_sorted_rows(read_submission(spark, f"{tmp_path}/submission"))
    assert [row[1:] for row in published] == [
        (row.customer_id, row.prediction) for row in recommendations
    ]

    merged = Table(spark, f"{tmp_path}/release/purchases").read()
    n_accepted = Table(spark, f"{tmp_path}/purchase_feed/accepted").read().count()
    assert (
        merged.select("seq").distinct().count()
        == len(read_rows(odd_shop, "purchases")) + n_accepted
    )
    assert collect_sorted_rows(
        Table(spark, f"{tmp_path}/release/companions").read()
    ) == collect_sorted_rows(companion_pairs(merged))

    final_markers = find_commit_markers(tmp_path)
    assert (
        weekly_release(spark, odd_shop, str(tmp_path)).orderBy("seq").collect()
        == recommendations
    )
    assert find_commit_markers(tmp_path) == final_markers


def test_empty_first_release_is_replaced_by_the_next(
    spark, empty_shop, small_shop, tmp_path
):
    assert weekly_release(spark, empty_shop, str(tmp_path)).isEmpty()
    assert read_submission(spark, f"{tmp_path}/submission").isEmpty()
    n_rows = weekly_release(spark, small_shop, str(tmp_path)).count()
    with pytest.raises(ValueError, match="Nobody bought"):
        weekly_release(spark, small_shop, str(tmp_path), week=date(2029, 9, 16))
    assert read_submission(spark, f"{tmp_path}/submission").count() == n_rows > 0


@pytest.mark.parametrize("strays", [[1], [3], [3650], [3650] * 5])
def test_latest_week_start_ignores_outlier_dates(spark, strays):
    day_offsets = [*range(-30, 1)] * 20 + strays
    purchases = make_df(
        spark,
        bought((LAST_DAY + timedelta(days=offset), 1, 1) for offset in day_offsets),
        "purchases",
    )
    assert get_latest_week_start(purchases) == LAST_WEEK_START


def test_incremental_release_matches_fresh_release_despite_mistyped_date(
    spark, odd_shop, tmp_path
):
    tables = edge_case_tables()
    customer_id = tables["customers"][-1][0]
    tables["customer_feed"].append(
        (9000, "late.csv", csv_line([customer_id, 1, 1, "ACTIVE", "NONE", 97, "ZZ-9"]))
    )
    tables["purchase_feed"].append(
        (9000, "late.csv", csv_line(["2029-09-22", customer_id, 100_000_001, 1.0, 1]))
    )
    next_data_dir = write_tables(tmp_path / "next", **tables)

    def run_releases(output_dir: str, *data_dirs: str) -> tuple[list, list]:
        *_, recommendations = (
            weekly_release(spark, data_dir, f"{tmp_path}/{output_dir}")
            for data_dir in data_dirs
        )
        return (
            recommendations.orderBy("seq").collect(),
            Table(spark, f"{tmp_path}/{output_dir}/release/customers").read().collect(),
        )

    (recommendations, customers), (fresh_recommendations, fresh_customers) = (
        run_concurrently(
            spark,
            [
                lambda: run_releases("continued", odd_shop, next_data_dir),
                lambda: run_releases("fresh", next_data_dir),
            ],
        )
    )
    assert [row[:4] for row in recommendations] == [
        row[:4] for row in fresh_recommendations
    ] and set(customers) == set(fresh_customers)
    assert [row.age for row in customers if row.customer_id == customer_id] == [97]
    assert {
        (row.week, row.n_postdated, len(row.prediction.split()))
        for row in recommendations
    } == {(LAST_WEEK_START, 1, 12)}


def test_ranker_is_published_only_if_strictly_better_than_rules(
    spark, odd_shop, tmp_path
):
    purchases = read_table(spark, odd_shop, "purchases")
    audience = read_table(spark, odd_shop, "audience")
    pairs = companion_pairs(purchases).checkpoint()
    constant_ranker = Ranker(LinearModel(0.0, {}))

    def get_release_predictions(learned_map12: float) -> list[str]:
        release = ReleasePipeline(spark, odd_shop, str(tmp_path), str(learned_map12))
        scores = {"rules": 0.5, "learned": learned_map12}
        recommendations = release.lists(
            purchases, LAST_WEEK_START + WEEK, pairs, constant_ranker, scores
        )
        return [row.prediction for row in recommendations.orderBy("seq").collect()]

    assert get_release_predictions(0.5) == [
        row.prediction
        for row in recommend(purchases, audience, pairs).orderBy("seq").collect()
    ]
    # Customer 0 bought all of their articles in their last week, and tied scores are ordered by article id.
    customer_index = [
        row["customer_id"] for row in read_rows(odd_shop, "audience")
    ].index(customer(0))
    purchased_articles = {
        row["article_id"]
        for row in read_rows(odd_shop, "purchases")
        if row["customer_id"] == customer(0)
    }
    assert get_release_predictions(0.6)[customer_index] == " ".join(
        f"{article:010d}" for article in sorted(purchased_articles)[:12]
    )
