"""Forecast next week's unit sales for each article."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    when,
)

from tillwise.functions.dates import days_between
from tillwise.functions.values import total
from tillwise.models.linear import fit_linear
from tillwise.session import materialize

# Lag features sum the sales in these inclusive windows, given in weeks before the forecast week.
_LAGS = ((1, 1), (2, 2), (3, 4), (5, 8), (9, 26))

# Search grid for the weekly volume at which the regression and last week's units get equal weight in a forecast.
_SHRINKAGE_VOLUMES = [4.0**power for power in range(1, 21)]


def demand_forecast(purchases: DataFrame, cutoff: date) -> DataFrame:
    """Return last week's units and the next week's forecast and actual units per article sold before ``cutoff``.

    A single global regression is trained on all weeks before the cutoff. It uses order counts as well as units,
    because ten customers buying one unit each is a stronger signal than one account buying ten. Articles are weighted
    inversely to their volume so that best sellers do not dominate the fit.

    A fit to mostly low-volume articles may not generalize to high-volume ones, so forecasts shrink towards the naive
    baseline of last week's units as volume grows. The shrinkage volume is tuned to beat that baseline in the most
    training weeks.
    """
    examples, feature_cols = _build_examples(purchases, cutoff)
    training = examples.filter(col("target_week") < 0)
    last_week = col("units_1_1")
    actual = col("actual_units")
    volume = (last_week + col("units_2_2") + col("units_3_4")) / 4
    model = fit_linear(training, feature_cols, "actual_units", weight=1 / (1 + volume))

    def forecast(shrinkage_volume: Column | float) -> Column:
        return last_week + (greatest(model.value(), lit(0.0)) - last_week) / (
            1 + (volume / shrinkage_volume) ** 4
        )

    gain = F.sum(
        (last_week - actual) ** 2 - (forecast(col("half_trust")) - actual) ** 2
    ).alias("gain")
    grid = training.withColumn("half_trust", explode(lit(_SHRINKAGE_VOLUMES)))
    by_week = grid.groupBy("half_trust", "target_week")
    scores = (
        by_week.agg(gain)
        .groupBy("half_trust")
        .agg(count_if(col("gain") > 0), F.sum("gain"))
        .collect()
    )
    *_, shrinkage_volume = max(
        (
            (n_improved, total_gain, candidate)
            for candidate, n_improved, total_gain in scores
        ),
        default=[1.0],
    )
    return examples.filter(col("target_week") == 0).select(
        "article_id",
        last_week.alias("last_week_units"),
        forecast(shrinkage_volume).alias("forecast_units"),
        actual,
    )


def _build_examples(purchases: DataFrame, cutoff: date) -> tuple[DataFrame, list[str]]:
    """Return one row per article and ``target_week`` up to 0 (which starts at the cutoff), and the feature names."""
    week = floor(days_between("t_dat", lit(cutoff)) / 7)
    weekly_sales = (
        purchases.filter(week <= 0)
        .groupBy("article_id", week.alias("week"))
        .agg(
            count("*").alias("units"),
            count_distinct("customer_id", "t_dat").alias("orders"),
        )
    )
    lag = col("target_week") - col("week")

    def sum_over_lags(measure: str, min_lag: int, max_lag: int) -> Column:
        return total(when(lag.between(min_lag, max_lag), col(measure)))

    features = {
        f"{measure}_{min_lag}_{max_lag}": sum_over_lags(measure, min_lag, max_lag)
        for measure in ("units", "orders")
        for min_lag, max_lag in _LAGS
    }
    target_weeks = sequence("week", least(col("week") + _LAGS[-1][1], lit(0)))
    examples = (
        weekly_sales.withColumn(
            "target_week",
            explode(array_union(target_weeks, array(lit(0).cast("long")))),
        )
        .groupBy("article_id", "target_week")
        .agg(
            *(feature.alias(name) for name, feature in features.items()),
            sum_over_lags("units", 0, 0).alias("actual_units"),
            bool_or(lag > 0).alias("on_sale"),
        )
    )
    return materialize(examples.filter("on_sale")), list(features)
