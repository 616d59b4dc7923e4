"""Offline evaluation of recommendations on held-out weeks."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillwise.defaults import LAST_WEEK_START
from tillwise.functions.dates import WEEK
from tillwise.operators import evaluation
from tillwise.sources.tables import read_table

# Lookback windows to compare, in days. 0 uses only best sellers.
BACKTEST_WINDOWS = (0, 3, 7, 14, 28)


def evaluate_recommendations(
    spark: SparkSession, data_dir: str, cutoff: date = LAST_WEEK_START
) -> DataFrame:
    """Compute mean average precision, recall and hit rate on the holdout period (default: the last week)."""
    return evaluation.evaluate(read_table(spark, data_dir, "purchases"), cutoff)


def candidate_source_hits(
    spark: SparkSession, data_dir: str, cutoff: date = LAST_WEEK_START
) -> DataFrame:
    """Count holdout hits per candidate source: purchase history, companions and best sellers."""
    return evaluation.count_hits_by_source(
        read_table(spark, data_dir, "purchases"), cutoff
    )


def backtest_history_windows(
    spark: SparkSession, data_dir: str, cutoff: date = LAST_WEEK_START, weeks: int = 4
) -> DataFrame:
    """Compute mean average precision per lookback window and held-out week to tune the window length."""
    cutoffs = [cutoff - week_offset * WEEK for week_offset in range(weeks)]
    return evaluation.backtest_windows(
        read_table(spark, data_dir, "purchases"), cutoffs, BACKTEST_WINDOWS
    )
