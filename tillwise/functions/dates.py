"""Date arithmetic. Trading weeks run from Wednesday to Tuesday."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import date_sub, datediff, lit, next_day

WEEK = timedelta(days=7)


def days_between(end: Column | str, start: Column | str) -> Column:
    """Return the number of whole days from ``start`` to ``end``."""
    return datediff(end, start)


def week_start(date_col: Column | str) -> Column:
    """Return the Wednesday on or before the given date."""
    return date_sub(next_day(date_col, "Wednesday"), 7)


def decay_weight(age_days: Column, half_life_days: float) -> Column:
    """Return an exponential decay weight that starts at 1 and halves every ``half_life_days``."""
    return F.pow(lit(0.5), age_days / half_life_days)
