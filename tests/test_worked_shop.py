"""Tests for reports on a small synthetic dataset with hand-computed expected values."""

import math
from datetime import date

import numpy as np
import pytest
from pyspark.errors import PySparkException

from tests.comparing import assert_same_rows
from tests.shop import customer, make_df, collect_sorted_rows, write_tables
from tillwise.cli import main
from tillwise.functions.parsing import parse_date
from tillwise.functions.values import log_price
from tillwise.jobs import JOBS
from tillwise.operators import history
from tillwise.operators.cleaning import project_columns
from tillwise.operators.ordering import head_tail
from tillwise.sources.schemas import ARTICLES
from tillwise.sources.store import Table
from tillwise.sources.tables import PATH_SETTING, read_table

ANN = customer(1)
BO = customer(2)
CY = customer(3)


def september(day: int) -> date:
    return date(2020, 9, day)


PURCHASES = [
    (0, september(1), ANN, 10, 10.0, 1),
    (1, september(10), ANN, 20, 20.0, 1),
    (2, september(10), ANN, 20, 20.0, 1),
    (3, september(12), BO, 10, 12.5, 2),
    (4, september(11), BO, 11, None, None),
    (5, september(17), BO, 20, 30.0, 2),
    (6, september(18), CY, 30, -1.0, 2),
]
ATTRIBUTES = (
    "article_id",
    "product_code",
    "section_no",
    "product_type_name",
    "index_group_name",
    "index_name",
    "seq",
)
CATALOGUE = [
    (10, 1, 7, "Top", "Adults", "Casual", 0),
    (11, 1, 7, "Top", "Adults", "Casual", 1),
    (20, 2, 8, "Cap", "Adults", "Sport", 2),
    (30, 3, 9, "Bib", "Babies", None, 3),
    (40, 2, 7, "Cap", "Babies", "Sport", 4),
    (50, None, None, None, None, None, 5),
]

EXPECTED = {
    "weekly_purchase_profile": [
        (date(2020, 8, 26), 1, 1, 1, 0, 0, 0, 10.0),
        (september(9), 4, 3, 2, 1, 1, 1, 20.0),
        (september(16), 2, 2, 2, 0, 0, 0, 14.5),
    ],
    "customer_value_scores": [
        (ANN, 8, 2, 5000, 1, 2, 4),
        (BO, 1, 3, 4250, 2, 4, 2),
        (CY, 0, 1, -100, 4, 1, 1),
    ],
    "product_companions": [(1, 2, 3, 20), (2, 1, 3, 10)],
    "lookalike_articles": [(40, 20, 1, 3), (50, None, 0, None)],
    "candidate_source_hits": [
        ("history", 2, 0, 0.0, 0.0),
        ("companion", 2, 1, 0.5, 0.5),
        ("best_seller", 6, 1, 1 / 6, 0.5),
        ("any", 6, 1, 1 / 6, 0.5),
    ],
    "backtest_history_windows": [
        row
        for days in (0, 3, 7, 14, 28)
        for row in [
            (date(2020, 8, 26), days, 1, 0.0),
            (september(2), days, 0, None),
            (september(9), days, 2, 0.0),
            (september(16), days, 2, 1 / 6 if days else 0.5),
        ]
    ],
    "subgroup_counts": [
        ("Adults", "Casual", 2),
        ("Adults", "Sport", 1),
        ("Babies", "Sport", 1),
    ],
    "top_categories": [
        ("Cap", 2, 1, 100 / 3),
        ("Top", 2, 2, 100 / 3),
        ("Bib", 1, 3, 100 / 6),
    ],
    "group_non_null_counts": [(ANN, 3, 3, 3, 3), (BO, 3, 3, 2, 2), (CY, 1, 1, 1, 1)],
    "date_coverage": [(september(1), september(18), 6)],
    "table_shape": [
        ("t_dat", "date", 7, 5),
        ("customer_id", "string", 7, 5),
        ("article_id", "bigint", 7, 5),
        ("price", "double", 7, 5),
        ("sales_channel_id", "int", 7, 5),
    ],
}


@pytest.fixture(scope="module")
def shop(tmp_path_factory):
    articles = [
        [dict(zip(ATTRIBUTES, article)).get(name) for name in ARTICLES.names]
        for article in CATALOGUE
    ]
    return write_tables(
        tmp_path_factory.mktemp("worked"), purchases=PURCHASES, articles=articles
    )


@pytest.fixture
def purchases(spark, shop):
    return read_table(spark, shop, "purchases")


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_expected_rows(spark, shop, name):
    assert_same_rows(JOBS[name](spark, shop).collect(), EXPECTED[name])


def test_article_centrality_matches_pagerank(spark, shop):
    transition_matrix = np.array(
        [[0, 1 / 4, 3 / 4, 0], [1 / 2, 0, 1 / 2, 0], [2 / 3, 1 / 3, 0, 0], [1 / 4] * 4]
    )
    scores = np.full(4, 1 / 4) @ np.linalg.matrix_power(
        0.15 / 4 + 0.85 * transition_matrix, 20
    )
    assert_same_rows(
        JOBS["article_centrality"](spark, shop).collect(),
        list(zip([10, 11, 20, 30], scores)),
    )


def test_repeat_counts(purchases):
    keyed_df = history.with_customer_key(purchases)
    expected = [(1, 10, 1), (1, 20, 2), (2, 10, 1), (2, 11, 1), (2, 20, 1), (3, 30, 1)]
    assert collect_sorted_rows(history.count_repeat_purchases(keyed_df)) == expected
    assert [
        row[-1] for row in collect_sorted_rows(history.attach_repeat_count(keyed_df))
    ] == [1, 2, 2, 1, 1, 1, 1]


def test_head_tail_and_projection(purchases):
    head_tail_df = project_columns(
        head_tail(purchases, n=2),
        ["side", "place", "seq", "price"],
        {"seq": "line"},
        ["price"],
    )
    assert head_tail_df.columns == ["side", "place", "line"]
    assert collect_sorted_rows(head_tail_df) == [
        ("head", 1, 0),
        ("head", 2, 1),
        ("tail", 1, 5),
        ("tail", 2, 6),
    ]


def test_log_price_is_null_unless_price_is_positive(purchases):
    assert collect_sorted_rows(purchases.select("seq", log_price("price")))[4:] == [
        (4, None),
        (5, math.log(30)),
        (6, None),
    ]


@pytest.mark.parametrize("text", ["2020-02-30", "2020-9-1", "2020-09-01 ", "", None])
def test_parse_date_accepts_only_valid_iso_dates(spark, text):
    assert make_df(spark, [("2020-02-29",)], "text string").select(
        parse_date("text")
    ).first()[0] == date(2020, 2, 29)
    with pytest.raises(PySparkException, match="Unreadable date"):
        make_df(spark, [(text,)], "text string").select(parse_date("text")).collect()


def test_studies_accept_custom_columns_and_fence_quantiles(spark, shop):
    channels_df = JOBS["value_counts"](spark, shop, "purchases", "sales_channel_id")
    assert collect_sorted_rows(channels_df, "rank") == [
        (1, 3, 1),
        (2, 3, 2),
        (None, 1, 3),
    ]
    shares_df = JOBS["category_shares"](spark, shop, "purchases", ["sales_channel_id"])
    assert_same_rows(
        shares_df.collect(),
        [("sales_channel_id", str(channel), 3, 300 / 7, channel) for channel in (1, 2)],
    )

    # The IQR fences are -3.4 and 34.1; the fences for the 0.4 and 0.6 quantiles are 1.25 and 31.25.
    narrow_options = {
        "table": "purchases",
        "column": "price",
        "lower": 0.4,
        "upper": 0.6,
    }
    assert [
        JOBS["has_outliers"](spark, shop, **options).first()[0]
        for options in ({}, narrow_options)
    ] == [False, True]
    assert [
        row.seq for row in JOBS["outlier_rows"](spark, shop, **narrow_options).collect()
    ] == [6]


def test_cli_accepts_table_path_and_custom_percentiles(spark, settings, shop, tmp_path):
    settings({PATH_SETTING.format("purchases"): "restored after the test"})
    options = [
        "--table",
        f"purchases={shop}/purchases.parquet",
        "--set",
        "percents=10,99.9",
    ]
    main(
        [
            "run",
            "profile_table",
            "--input",
            "nowhere",
            "--output",
            str(tmp_path),
            *options,
        ],
        spark,
    )
    profile_df = (
        Table(spark, f"{tmp_path}/results/profile_table")
        .read()
        .filter("column_name = 'price'")
    )
    assert tuple(profile_df.select("q10", "q50", "q99_9").first()) == pytest.approx(
        (4.5, 16.25, 29.95)
    )
