"""Tests for data cleaning and customer profiling on six synthetic customers."""

import pytest
from pytest import approx

from tests.shop import LAST_DAY, NAN, customer, make_df, collect_sorted_rows
from tillwise.operators import cleaning, frequencies, missing, profiling

ROWS = [
    ("c1", 1, 1, "ACTIVE", "Regularly", 20),
    ("c2", 1, None, "ACTIVE", "Monthly", 30),
    ("c3", None, NAN, "PRE-CREATE", "None", 35),
    ("c4", NAN, None, None, "NONE", None),
    ("c5", None, None, None, None, 60),
    ("c6", 1, 1, None, "Regularly", NAN),
]


@pytest.fixture(scope="module")
def customers(spark):
    return make_df(
        spark, [(*row, "ZZ-1", seq) for seq, row in enumerate(ROWS)], "customers"
    )


def test_cleaning_imputes_all_missing_values_and_preserves_fractional_median(customers):
    cleaned_df = cleaning.clean_customers(customers)
    assert [row[:6] for row in collect_sorted_rows(cleaned_df)] == [
        ("c1", 1, 1, "ACTIVE", "Regularly", 20),
        ("c2", 1, 0, "ACTIVE", "Monthly", 30),
        ("c3", 0, 0, "PRE-CREATE", "NONE", 35),
        ("c4", 0, 0, "NONE", "NONE", 32.5),
        ("c5", 0, 0, "NONE", "NONE", 60),
        ("c6", 1, 1, "NONE", "Regularly", 32.5),
    ]
    assert collect_sorted_rows(
        cleaning.clean_customers(cleaned_df)
    ) == collect_sorted_rows(cleaned_df)


def test_imputes_fractional_median_in_integer_column(spark):
    ages_df = make_df(spark, [(1,), (2,), (None,)], "age int")
    assert collect_sorted_rows(cleaning.impute_median(ages_df, "age")) == [
        (1,),
        (1.5,),
        (2,),
    ]


@pytest.mark.parametrize("day, article", [(None, 1), (LAST_DAY, None)])
def test_purchase_with_null_date_or_article_raises(spark, day, article):
    with pytest.raises(ValueError, match="Unreadable date or article id"):
        cleaning.clean_purchases(
            make_df(spark, [(0, day, customer(1), article, 1.0, 1)], "purchases")
        )


def test_nan_is_treated_as_missing(customers):
    assert [
        row.customer_id for row in cleaning.drop_incomplete_rows(customers).collect()
    ] == ["c1"]
    null_counts = {
        name: n for name, n in profiling.count_nulls(customers).collect() if n
    }
    assert null_counts == {
        "fn": 3,
        "active": 4,
        "club_member_status": 3,
        "fashion_news_frequency": 1,
        "age": 2,
    }


def test_missing_patterns(customers):
    rows = collect_sorted_rows(
        missing.explode_missing_patterns(customers, missing.CUSTOMER_PATTERNS)
    )
    assert {
        name: " ".join(row[1] for row in rows if row[0] == name)
        for name in missing.CUSTOMER_PATTERNS
    } == {
        "no_active_no_fn": "c3 c4 c5",
        "no_active_with_fn": "c2",
        "no_status_no_fn": "c4 c5",
        "no_status_no_news": "c4 c5",
        "no_status_no_active": "c4 c5",
    }


def test_category_shares_count_nulls_only_in_denominator(customers):
    shares_df = frequencies.category_shares(customers, ["club_member_status"])
    assert {row.label: row.ratio for row in shares_df.collect()} == approx(
        {"ACTIVE": 100 / 3, "PRE-CREATE": 100 / 6}
    )


def test_group_means_include_null_group(customers):
    filled_df = cleaning.fill_defaults(customers.drop("seq"), cleaning.FLAG_DEFAULTS)
    assert collect_sorted_rows(
        profiling.compute_group_means(filled_df, "club_member_status")
    ) == [
        (None, 3, 1 / 3, 1 / 3, 60),
        ("ACTIVE", 2, 1, 0.5, 25),
        ("PRE-CREATE", 1, 0, 0, 35),
    ]
