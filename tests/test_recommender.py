"""Tests for the rule-based recommender on a dataset small enough to verify by hand."""

from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit, rand

from tests.shop import bought, customer, make_df, collect_sorted_rows
from tillwise.functions.ids import article_token, hex_suffix_key, narrow_article_id
from tillwise.operators import companions, evaluation, history, popularity, recommend

ARTICLE_ID_BY_LETTER = {letter: 100_000_001 + i for i, letter in enumerate("ABCDEFG")}
LETTER_BY_ARTICLE_ID = {
    article: letter for letter, article in ARTICLE_ID_BY_LETTER.items()
}
KEYS = [1, 2**63 - 1, -(2**63), -1, 255, 16]
C1, C2, C3, C4, C5, C6 = KEYS
LAST_WEEK = date(2020, 9, 16)

VISITS = [
    ("03-01", C3, "DDD"),
    ("03-02", C3, "B"),
    ("06-01", C5, "G"),
    ("09-15", C1, "E"),
    ("09-16", C1, "AA"),
    ("09-18", C2, "F"),
    ("09-20", C2, "A"),
    ("09-21", C2, "EE"),
    ("09-22", C1, "CB"),
    ("09-22", C4, "FA"),
]


def spell(articles) -> str:
    return "".join(LETTER_BY_ARTICLE_ID[article] for article in articles)


@pytest.fixture(scope="module")
def purchases(spark):
    rows = [
        (date.fromisoformat(f"2020-{day}"), key, ARTICLE_ID_BY_LETTER[letter])
        for day, key, basket in VISITS
        for letter in basket
    ]
    return make_df(spark, bought(rows), "purchases")


@pytest.fixture(scope="module")
def audience(spark):
    return make_df(spark, enumerate(map(customer, KEYS)), "audience")


@pytest.fixture(scope="module")
def pairs(purchases):
    return companions.companion_pairs(purchases).checkpoint()


def test_companion_scores_sum_units_over_distinct_buyers(pairs):
    actual = {
        spell([article, companion]): score
        for article, companion, score in pairs.collect()
    }
    assert actual == {"AE": 3, "BD": 3, "CA": 2, "DB": 1, "EA": 3, "FA": 2}


def test_single_article_lookup_matches_mined_pairs(purchases):
    assert collect_sorted_rows(
        companions.find_top_companion(purchases, ARTICLE_ID_BY_LETTER["F"])
    ) == [(ARTICLE_ID_BY_LETTER["A"], 2)]
    assert companions.find_top_companion(purchases, ARTICLE_ID_BY_LETTER["G"]).isEmpty()


def test_best_sellers_default_to_the_last_seven_days(purchases):
    for since in (LAST_WEEK, None):
        best_sellers = collect_sorted_rows(
            popularity.popular_articles(purchases, since), "rank"
        )
        assert [
            f"{LETTER_BY_ARTICLE_ID[article]}{units}"
            for article, units, _ in best_sellers
        ] == ["A4", "E2", "F2", "B1", "C1"]


def test_history_window_ends_at_each_customers_last_purchase(purchases):
    ranked = (
        history.rank_history(history.with_customer_key(purchases))
        .orderBy("rank")
        .collect()
    )
    actual = [
        spell(row.article_id for row in ranked if row.customer_key == key)
        for key in KEYS
    ]
    assert actual == ["ACB", "EAF", "DB", "FA", "G", ""]


def test_companions_rank_after_history_and_are_deduplicated(purchases, pairs):
    predictions = dict(
        recommend.concat_predictions(
            recommend.personal_candidates(purchases, pairs)
        ).collect()
    )
    assert [spell(map(int, predictions[key].split(" "))) for key in KEYS[:5]] == [
        "ACBED",
        "EAF",
        "DB",
        "FAE",
        "G",
    ]


@pytest.mark.parametrize(
    "options, expected",
    [
        ({}, ["ACBEDAEFBC", "EAFAEFBC", "DBAEFBC", "FAEAEFBC", "GAEFBC", "AEFBC"]),
        ({"k": 6}, ["ACBEDA", "EAFAEF", "DBAEFB", "FAEAEF", "GAEFBC", "AEFBC"]),
        ({"k": 2}, ["AC", "EA", "DB", "FA", "GA", "AE"]),
        ({"distinct": True}, ["ACBEDF", "EAFBC", "DBAEFC", "FAEBC", "GAEFBC", "AEFBC"]),
        ({"since": date(2021, 1, 1)}, ["ACBED", "EAF", "DB", "FAE", "G", ""]),
    ],
)
def test_final_recommendations(purchases, audience, pairs, options, expected):
    recommendations = (
        recommend.recommend(purchases, audience, pairs, **options)
        .orderBy("seq")
        .collect()
    )
    assert [spell(row.article_ids) for row in recommendations] == expected
    assert [row.prediction for row in recommendations] == [
        " ".join(f"0{ARTICLE_ID_BY_LETTER[letter]}" for letter in letters)
        for letters in expected
    ]


def test_recommendations_do_not_depend_on_saved_pairs_or_row_order(
    purchases, audience, pairs
):
    shuffled = purchases.orderBy(rand(3)).repartition(5)
    assert collect_sorted_rows(
        recommend.recommend(shuffled, audience)
    ) == collect_sorted_rows(recommend.recommend(purchases, audience, pairs))


def test_ids_with_same_suffix_share_recommendations_and_are_preserved(
    spark, purchases, pairs
):
    colliding_ids = [customer(C1, "b"), customer(C1, "c"), customer(C1, "c")]
    recommendations = (
        recommend.recommend(
            purchases, make_df(spark, enumerate(colliding_ids), "audience"), pairs
        )
        .orderBy("seq")
        .collect()
    )
    assert [(row.customer_id, spell(row.article_ids)) for row in recommendations] == [
        (customer_id, "ACBEDAEFBC") for customer_id in colliding_ids
    ]


def test_concat_predictions_preserves_rank_order_for_long_lists(spark):
    candidates = spark.range(1, 25_001).selectExpr(
        "7L AS customer_key", "50000 - id AS article_id", "int(id) AS rank"
    )
    expected = " ".join(f"{50_000 - rank:010d}" for rank in range(1, 25_001))
    assert collect_sorted_rows(recommend.concat_predictions(candidates)) == [
        (7, expected)
    ]


def test_ranking_metrics_count_only_the_first_occurrence_of_a_hit(spark):
    recommendations = make_df(
        spark,
        [(1, [5, 9, 5, 6]), (2, [9]), (4, [5])],
        "customer_key long, article_ids array<long>",
    )
    ground_truth = make_df(
        spark,
        [(1, 5), (1, 6), (1, 7), (2, 5), (3, 5)],
        "customer_key long, article_id long",
    )
    assert tuple(
        evaluation.compute_ranking_metrics(recommendations, ground_truth).first()
    ) == pytest.approx((3, (1 + 2 / 4) / 3 / 3, 2 / 9, 1 / 3))


def test_keys_are_signed_and_case_insensitive(spark):
    customer_ids = [*map(customer, KEYS), "É-00000000000000FF"]
    actual = (
        make_df(spark, enumerate(customer_ids), "audience")
        .orderBy("seq")
        .select(hex_suffix_key("customer_id"))
        .collect()
    )
    assert [key for (key,) in actual] == [*KEYS, 255]


@pytest.mark.parametrize(
    "bad",
    ["a" * 60 + "12zz", "f" * 15, "a" * 63 + "é", "a" * 63 + " ", "-" + "1" * 15, None],
)
def test_id_without_valid_hex_suffix_raises(spark, bad):
    with pytest.raises(PySparkException, match="Unreadable customer id"):
        make_df(spark, [(0, bad)], "audience").select(
            hex_suffix_key("customer_id")
        ).collect()


def test_long_article_ids_are_never_truncated(spark):
    long_ids = make_df(spark, [(98_765_432_101,)], "id long")
    assert long_ids.select(article_token("id"), article_token(lit(7))).first() == (
        "98765432101",
        "0000000007",
    )
    with pytest.raises(PySparkException, match="Unreadable article id: 98765432101"):
        long_ids.select(narrow_article_id("id")).collect()
