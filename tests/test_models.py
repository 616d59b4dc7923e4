"""Models beat their baselines on held-out data, avoid data leakage, and handle edge-case and empty datasets."""

import math
from collections import Counter, defaultdict
from functools import partial
from statistics import mean, median

import numpy as np
import pytest

from tests import shop as shops
from tests.comparing import assert_matches_sql
from tests.shop import expected_customer_key, read_rows, collect_sorted_rows
from tests.traffic import measure_shuffle_bytes
from tillwise.defaults import LAST_WEEK_START
from tillwise.jobs import JOBS
from tillwise.models.factorization import Factorization
from tillwise.models.linear import LinearModel, fit_logistic
from tillwise.models.nearest import top_k_articles
from tillwise.models.segments import customer_segments
from tillwise.plans import learning
from tillwise.plans.shared_sql import (
    KEYED_PURCHASES_CTE,
    LAST_WEEK,
    candidates_sql,
    popular,
)

MODEL_JOBS = [name for name in JOBS if name.startswith("learned_")]


def roc_auc(scores_and_labels) -> float:
    """Return the probability that a positive example outscores a negative one, counting ties as half."""
    positive = [score for score, label in scores_and_labels if label]
    negative = np.sort([score for score, label in scores_and_labels if not label])
    doubled_ranks = np.searchsorted(negative, positive, "left") + np.searchsorted(
        negative, positive, "right"
    )
    return doubled_ranks.mean() / 2 / len(negative)


@pytest.fixture(scope="module")
def purchases(medium_shop):
    return read_rows(medium_shop, "purchases")


@pytest.fixture(scope="module")
def held_out(purchases):
    return {
        (row["customer_id"], row["article_id"])
        for row in purchases
        if row["t_dat"] >= LAST_WEEK_START
    }


@pytest.fixture(scope="module", params=["as it is", "with a hot article"])
def either_shop(request, medium_shop, purchases, tmp_path_factory):
    """The medium dataset, or a skewed copy in which every third purchase is of the same article."""
    if request.param == "as it is":
        return medium_shop
    rows = [
        row | {"article_id": 1} if i % 3 == 0 else row
        for i, row in enumerate(purchases)
    ]
    tables = {"purchases": rows, "audience": read_rows(medium_shop, "audience")}
    table_values = {
        name: [
            [row[column] for column in shops.SCHEMAS[name].names]
            for row in tables[name]
        ]
        for name in tables
    }
    return shops.write_tables(tmp_path_factory.mktemp("hot"), **table_values)


def test_learned_recommendations_beat_popularity_baseline(spark, either_shop):
    purchases = read_rows(either_shop, "purchases")
    held_out = {
        (row["customer_id"], row["article_id"])
        for row in purchases
        if row["t_dat"] >= LAST_WEEK_START
    }
    recommendations = defaultdict(list)
    for customer_id, *entry in collect_sorted_rows(
        learning.learned_recommendations(spark, either_shop)
    ):
        recommendations[customer_id].append(entry)
    training = [row for row in purchases if row["t_dat"] < LAST_WEEK_START]
    audience = {row["customer_id"] for row in read_rows(either_shop, "audience")}
    assert recommendations.keys() == audience & {row["customer_id"] for row in training}
    top_articles = {}
    for customer_id, entries in recommendations.items():
        ranks, top_articles[customer_id], scores = zip(*entries)
        assert (
            ranks == tuple(range(1, 13)) and len(set(top_articles[customer_id])) == 12
        )
        assert list(scores) == sorted(scores, reverse=True)

    best_sellers = [
        article
        for article, _ in Counter(row["article_id"] for row in training).most_common(12)
    ]
    hits = sum(
        (customer_id, article) in held_out
        for customer_id in top_articles
        for article in top_articles[customer_id]
    )
    assert hits >= 1.5 * sum(
        (customer_id, article) in held_out
        for customer_id in top_articles
        for article in best_sellers
    )
    assert (
        max(Counter(map(frozenset, top_articles.values())).values())
        <= len(top_articles) / 2
    )


def test_ranker_scores_purchased_candidates_higher(spark, medium_shop, held_out):
    ranked = learning.learned_candidate_ranking(spark, medium_shop)
    positives = {
        (expected_customer_key(customer_id), article)
        for customer_id, article in held_out
    }
    rows = collect_sorted_rows(ranked, "customer_key", "rank")
    assert roc_auc([(row[2], row[:2] in positives) for row in rows]) >= 0.78
    assert rows == sorted(rows, key=lambda row: (row[0], -row[2], row[1]))
    assert_matches_sql(
        ranked.select("customer_key", "article_id"),
        f"""
        WITH {KEYED_PURCHASES_CTE}, training AS (SELECT * FROM keyed WHERE t_dat < {LAST_WEEK})
        SELECT customer_key, article_id FROM {candidates_sql("training")}
        UNION SELECT customer_key, best.article_id FROM training, {popular("training", f"{LAST_WEEK} - 7")} best
    """,
        medium_shop,
    )


def test_nearest_neighbour_is_usually_in_the_same_section(spark, medium_shop):
    rows = [
        row
        for row in learning.learned_article_vectors(spark, medium_shop).collect()
        if row.section_no
    ]
    vectors = np.array([row.embedding for row in rows])
    assert vectors.shape[1] == 32 and np.allclose(np.linalg.norm(vectors, axis=1), 1)
    nearest = (vectors @ vectors.T - 9 * np.eye(len(rows))).argmax(axis=1)
    assert (
        mean(
            row.section_no == rows[neighbour].section_no
            for row, neighbour in zip(rows, nearest)
        )
        >= 0.5
    )


def test_age_imputation_beats_median_baseline(spark, medium_shop, purchases):
    rows = learning.learned_age_imputation(spark, medium_shop).collect()
    buyers = {row["customer_id"] for row in purchases}
    train_ages = [row.filled_age for row in rows if row.split == "train"]
    test_rows = [
        row for row in rows if row.split == "test" and row.customer_id in buyers
    ]
    min_age = min(train_ages)
    median_age = median(train_ages)
    max_age = max(train_ages)
    assert all(min_age <= row.predicted_age <= max_age for row in rows)
    mae = mean(abs(row.predicted_age - row.filled_age) for row in test_rows)
    assert mae <= 0.75 * mean(abs(median_age - row.filled_age) for row in test_rows)


def test_segments_are_compact_and_converged(spark, medium_shop, purchases):
    section_by_article = {
        row["article_id"]: row["section_no"]
        for row in read_rows(medium_shop, "articles")
    }
    sections = sorted(set(section_by_article.values()) - {None})
    units = Counter(
        (row["customer_id"], section_by_article.get(row["article_id"]))
        for row in purchases
    )
    rows = learning.learned_customer_segments(spark, medium_shop).collect()
    profiles = np.array(
        [
            [units[row.customer_id, section] / row.units for section in sections]
            for row in rows
        ]
    )
    labels = np.array([row.segment for row in rows])
    assert set(labels) == set(range(8)) and np.allclose(profiles.sum(axis=1), 1)

    centroids = np.array([profiles[labels == label].mean(axis=0) for label in range(8)])
    distances = ((profiles[:, None] - centroids) ** 2).sum(axis=2)
    assigned_distances = distances[np.arange(len(rows)), labels]
    assert np.allclose(assigned_distances, [row.distance for row in rows])
    assert (assigned_distances <= distances.min(axis=1)).mean() >= 0.95
    assert (
        assigned_distances.sum()
        <= 0.7 * ((profiles - profiles.mean(axis=0)) ** 2).sum()
    )


def test_return_propensity_is_discriminative_and_calibrated(spark, medium_shop):
    scores_and_labels = [
        row[1:]
        for row in learning.learned_return_propensity(spark, medium_shop).collect()
    ]
    base_rate = mean(returned for _, returned in scores_and_labels)
    assert roc_auc(scores_and_labels) >= 0.75
    assert mean(
        (probability - returned) ** 2 for probability, returned in scores_and_labels
    ) < base_rate * (1 - base_rate)


def test_forecast_beats_last_week_baseline(spark, either_shop):
    purchases = read_rows(either_shop, "purchases")
    rows = learning.learned_demand_forecast(spark, either_shop).collect()
    weekly_units = Counter(
        (row["article_id"], (row["t_dat"] - LAST_WEEK_START).days // 7)
        for row in purchases
    )
    expected = {
        article: (weekly_units[article, -1], weekly_units[article, 0])
        for article, week in weekly_units
        if week < 0
    }
    assert {
        row.article_id: (row.last_week_units, row.actual_units) for row in rows
    } == expected
    squared_error = sum((row.forecast_units - row.actual_units) ** 2 for row in rows)
    assert squared_error < sum(
        (row.last_week_units - row.actual_units) ** 2 for row in rows
    )


@pytest.fixture(scope="module")
def shop_without_last_week(tmp_path_factory):
    tables = shops.edge_case_tables()
    tables["purchases"] = [
        row for row in tables["purchases"] if row[1] < LAST_WEEK_START
    ]
    return shops.write_tables(tmp_path_factory.mktemp("shortened"), **tables)


@pytest.mark.parametrize(
    "name, key, prediction",
    [
        ("learned_recommendations", ["customer_id", "rank"], "score"),
        ("learned_candidate_ranking", ["customer_key", "article_id"], "chance"),
        ("learned_demand_forecast", ["article_id"], "forecast_units"),
        ("learned_return_propensity", ["customer_id"], "chance"),
    ],
)
def test_held_out_week_does_not_leak_into_predictions(
    spark, odd_shop, shop_without_last_week, name, key, prediction
):
    with_holdout, without_holdout = (
        {
            row[:-1]: row[-1]
            for row in JOBS[name](spark, data_dir).select(*key, prediction).collect()
        }
        for data_dir in (odd_shop, shop_without_last_week)
    )
    assert with_holdout and all(map(math.isfinite, with_holdout.values()))
    assert with_holdout == pytest.approx(without_holdout, abs=1e-3)


def test_held_out_ages_do_not_leak_into_predictions(spark, odd_shop, tmp_path):
    tables = shops.edge_case_tables()
    tables["customers"] = [
        (*row[:5], 77.0, *row[6:]) if row[0][-1] in "012" else row
        for row in tables["customers"]
    ]
    original_predictions, perturbed_predictions = (
        dict(
            learning.learned_age_imputation(spark, data_dir)
            .select("customer_id", "predicted_age")
            .collect()
        )
        for data_dir in (odd_shop, shops.write_tables(tmp_path, **tables))
    )
    assert len(original_predictions) == len(tables["customers"])
    assert original_predictions == pytest.approx(perturbed_predictions)


def test_embeddings_and_segments_handle_edge_cases(spark, odd_shop):
    vectors = [
        row.embedding
        for row in learning.learned_article_vectors(spark, odd_shop).collect()
    ]
    assert np.allclose(np.linalg.norm(vectors, axis=1), 1)
    segments = learning.learned_customer_segments(spark, odd_shop).collect()
    assert segments and all(
        0 <= row.segment < 8 and row.distance >= 0 for row in segments
    )


def test_factors_do_not_depend_on_how_a_hot_article_is_split(spark, settings):
    """Even customers buy even articles and odd customers odd ones; all even customers also buy article 100."""
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    rows = [
        (str(customer_id), (customer_id + 2 * step) % 20, 1.0)
        for customer_id in range(80)
        for step in range(3)
    ]
    rows += [(str(customer_id), 100, 1.0) for customer_id in range(0, 80, 2)]
    interactions = shops.make_df(
        spark, rows, "customer_id string, article_id long, strength double"
    )
    split_model, unsplit_model = (
        Factorization(interactions, 8, confidence=1.0, slot_size=size)
        for size in (12, 1000)
    )

    article_factors = [
        vector for _, vector, _ in collect_sorted_rows(split_model.traits)
    ]
    assert np.allclose(
        article_factors,
        [vector for _, vector, _ in collect_sorted_rows(unsplit_model.traits)],
        rtol=0,
        atol=1e-9,
    )
    scores_and_labels = [
        (np.dot(vector, article_factors[-1]), int(customer_id) % 2 == 0)
        for customer_id, vector in collect_sorted_rows(split_model.tastes)
    ]
    assert roc_auc(scores_and_labels) == 1


def test_vectors_are_not_shuffled_per_interaction(spark):
    n, dimensions = 60_000, 32
    columns = (
        "string(id % 600) AS customer_id",
        "pmod(xxhash64(id), 2000) AS article_id",
        "1D AS strength",
    )
    interactions = spark.range(n).selectExpr(*columns).distinct()
    shuffle_bytes = {
        n_factors: measure_shuffle_bytes(
            spark, partial(Factorization, interactions, n_factors, confidence=1.0)
        )
        for n_factors in (1, dimensions)
    }
    n_blocks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert (
        shuffle_bytes[dimensions] - shuffle_bytes[1]
        < 1.1 * (4 * 600 + 3 * 2000) * n_blocks * 8 * dimensions
    )


def test_adjacent_blocks_share_one_copy_of_a_vector(spark):
    dimensions = 32
    columns = (
        "string(id % 600) AS customer_id",
        "pmod(xxhash64(id), 600) AS article_id",
        "1D AS strength",
    )
    fit = partial(
        Factorization,
        spark.range(12_000).selectExpr(*columns).distinct(),
        dimensions,
        confidence=1.0,
    )
    one_copy_per_pass_bytes = 7 * 600 * 8 * dimensions
    assert measure_shuffle_bytes(spark, fit) < 3.5 * one_copy_per_pass_bytes


@pytest.mark.parametrize(
    "n_articles, block_size", [(3000, 100_000), (3000, 1200), (30, 5), (7, 5)]
)
def test_top_k_articles_matches_brute_force(spark, n_articles, block_size):
    rng = np.random.default_rng(1)
    customer_factors = rng.integers(-3, 4, (60, 4)).astype(float)
    article_factors = rng.integers(-2, 3, (n_articles, 4)) * rng.choice(
        [1.0, 2.0, 8.0], (n_articles, 1)
    )
    customer_factors[0] = 0
    actual = top_k_articles(
        shops.make_df(
            spark,
            enumerate(customer_factors.tolist()),
            "customer_id long, vector array<double>",
        ),
        shops.make_df(
            spark,
            enumerate(article_factors.tolist()),
            "article_id long, vector array<double>",
        ),
        dimensions=4,
        k=12,
        block_size=block_size,
    )
    assert collect_sorted_rows(actual) == [
        (customer_id, rank, article, scores[article])
        for customer_id, scores in enumerate(customer_factors @ article_factors.T)
        for rank, article in enumerate(np.argsort(-scores, kind="stable")[:12], start=1)
    ]


def test_top_k_articles_does_not_collect_vectors_to_driver(spark, monkeypatch):
    customer_factors = shops.make_df(
        spark,
        [("a", [1.0, 0.0]), ("b", [0.0, 1.0])],
        "customer_id string, vector array<double>",
    )
    vectors = [[9.0, 0.0], [5.0, 1.0], [0.0, 2.0]]
    article_factors = shops.make_df(
        spark, enumerate(vectors), "article_id long, vector array<double>"
    )
    with monkeypatch.context() as patch:
        for name in ("toArrow", "toPandas", "toLocalIterator", "collect"):
            patch.setattr(
                type(article_factors), name, lambda *_: pytest.fail("Rows left Spark")
            )
        actual = top_k_articles(
            customer_factors, article_factors, dimensions=2, k=1, block_size=2
        )
    assert collect_sorted_rows(actual) == [("a", 1, 0, 9.0), ("b", 1, 2, 2.0)]


def test_segments_handle_high_cardinality_sections(spark):
    articles = spark.range(20_000).selectExpr(
        "id AS article_id", "CAST(id AS int) AS section_no"
    )
    skewed_article_expr = "if(id % 4 = 0, 5 * id, id div 4 % 2) AS article_id"
    purchases = spark.range(4000).selectExpr(
        "string(id div 4) AS customer_id", skewed_article_expr
    )
    segments = customer_segments(purchases, articles, k=2).collect()
    assert (
        len(segments) == 1000
        and len({(int(row.customer_id) % 2, row.segment) for row in segments}) == 2
    )
    assert len({row.segment for row in segments}) == 2


@pytest.mark.parametrize("name", MODEL_JOBS)
def test_empty_dataset_returns_no_rows(spark, empty_shop, name):
    assert JOBS[name](spark, empty_shop).collect() == []


def test_single_class_model_predicts_a_constant_after_round_trip(spark):
    examples = shops.make_df(spark, [(1.0, False), (2.0, False)], "x double, y boolean")
    model = LinearModel.from_table(fit_logistic(examples, ["x"], "y").to_table(spark))
    assert [
        probability for (probability,) in examples.select(model.chance()).collect()
    ] == pytest.approx([0.25, 0.25])
