"""Tests for column statistics, using hand-computed values for small inputs and NumPy for larger ones."""

import numpy as np
import pytest
from pytest import approx

from tests.shop import NAN, make_df, collect_sorted_rows
from tillwise.operators import histograms, outliers, profiling
from tillwise.operators.outliers import WIDE_QUANTILES
from tillwise.operators.quantiles import Distribution


def numbers(spark, values):
    return make_df(spark, enumerate(values), "seq long, x double")


@pytest.fixture(scope="module")
def lopsided(spark):
    return Distribution(
        numbers(spark, [1, 2, 3, 4, 5, 6, 7, 8, 9, 101, None, NAN]), "x"
    )


def test_summary_statistics(lopsided):
    (summary,) = profiling.describe_numeric(
        lopsided.table.drop("seq"), [1, 99]
    ).collect()
    assert summary.asDict() == approx(
        {
            "column_name": "x",
            "n": 10,
            "mean": 14.6,
            "std": 30.467469,
            "min_value": 1,
            "q1": 1.09,
            "q50": 5.5,
            "q99": 92.72,
            "max_value": 101,
        }
    )


@pytest.mark.parametrize(
    "values, expected",
    [([*range(1, 10), 101, NAN], 3.119786), ([0.1] * 3, 0), ([1, 2], None)],
)
def test_skewness_is_adjusted_for_sample_size(spark, values, expected):
    assert profiling.sample_skewness(
        numbers(spark, values), "x"
    ).first().skewness == approx(expected)


def test_outlier_fences(lopsided):
    assert outliers.outlier_fences(lopsided).first() == (-3.5, 14.5, 0, 1, True)
    assert tuple(outliers.outlier_fences(lopsided, WIDE_QUANTILES).first()) == approx(
        (-136.355, 230.165, 0, 0, False)
    )
    assert collect_sorted_rows(outliers.outlier_rows(lopsided)) == [(9, 101)]


def test_wider_box_quantiles_do_not_change_whiskers(lopsided):
    assert tuple(outliers.box_stats(lopsided).first()) == approx(
        (3.25, 5.5, 7.75, 1, 9, 14.6, 1)
    )
    assert tuple(outliers.box_stats(lopsided, WIDE_QUANTILES).first()) == approx(
        (1.09, 5.5, 92.72, 1, 9, 14.6, 1)
    )


def test_whisker_never_ends_inside_box(spark):
    box = outliers.box_stats(Distribution(numbers(spark, [0, 0, 0, 100]), "x")).first()
    assert (box.box_hi, box.whisker_hi, box.n_fliers) == (25, 25, 1)


@pytest.mark.parametrize(
    "values, expected", [([0, 10, 10, 10, 10], True), ([-1, 2, 3, 4, 7], False)]
)
def test_outliers_can_include_zero_but_exclude_values_on_fences(
    spark, values, expected
):
    assert outliers.has_outliers(Distribution(numbers(spark, values), "x")).first() == (
        expected,
    )


@pytest.mark.parametrize("n_outliers, shown", [(10, 10), (11, 5)])
def test_preview_is_truncated_above_ten_outliers(spark, n_outliers, shown):
    preview_df = outliers.preview_outliers(
        Distribution(numbers(spark, [9] * n_outliers + [1] * 100), "x")
    )
    assert collect_sorted_rows(preview_df) == [
        (seq, 9, n_outliers) for seq in range(shown)
    ]


def test_histograms_include_empty_bins_and_max_value(lopsided):
    assert collect_sorted_rows(histograms.histogram_fixed(lopsided, 4)) == [
        (0, 1, 26, 9),
        (1, 26, 51, 0),
        (2, 51, 76, 0),
        (3, 76, 101, 1),
    ]
    assert [
        row[3] for row in collect_sorted_rows(histograms.histogram_auto(lopsided))
    ] == [9, 0, 0, 0, 0, 0, 1]


def test_constant_column_produces_single_unit_width_bin(spark):
    assert collect_sorted_rows(
        histograms.histogram_auto(Distribution(numbers(spark, [3, 3]), "x"))
    ) == [(0, 2.5, 3.5, 2)]


def test_binning_matches_numpy_at_floating_point_edges(spark):
    values = [step / 10 for step in range(1, 72)]
    actual = collect_sorted_rows(
        histograms.histogram_fixed(Distribution(numbers(spark, values), "x"), 70)
    )
    assert [row[3] for row in actual] == np.histogram(values, 70)[0].tolist()


def test_quantiles_are_exact_across_partitions_with_skewed_data(spark, settings):
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "9",
        }
    )
    values = [
        *np.random.default_rng(1).lognormal(size=2000).tolist(),
        *[1.5] * 1000,
        0.0,
        -0.0,
    ]
    distribution = Distribution(numbers(spark, values), "x")
    probs = [0, 0.001, 0.25, 0.4441, 0.5, 0.9, 0.999, 1]
    assert distribution.quantiles(probs) == approx(
        np.quantile(values, probs).tolist(), rel=1e-12
    )
    actual = collect_sorted_rows(histograms.histogram_auto(distribution))
    assert [row[3] for row in actual] == np.histogram(values, "auto")[0].tolist()


def test_profiles_table_without_numeric_columns(spark):
    (row,) = profiling.profile_table(
        make_df(spark, [("a",), (None,)], "label string")
    ).collect()
    assert row == ("label", "string", 2, 1, 1, *[None] * 7)
