"""Missing-value patterns across columns."""

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, col, count_if, explode, when

from tillwise.functions.values import is_missing, nan_to_null, named_struct
from tillwise.operators.reshaping import aggregate_to_rows


@dataclass(frozen=True)
class MissingPattern:
    """A pattern in which all ``missing`` columns are missing and all ``present`` columns are populated.

    ``sentinels`` maps a ``missing`` column to the placeholder values that also count as missing.
    """

    missing: Sequence[str]
    present: Sequence[str] = ()
    sentinels: Mapping[str, Sequence[str]] = field(default_factory=dict)

    def matches(self, df: DataFrame) -> Column:
        """Return a predicate for the rows of ``df`` that match the pattern."""
        missing_conditions = [
            is_missing(df, name) | col(name).isin(*self.sentinels.get(name, ()))
            for name in self.missing
        ]
        return reduce(
            operator.and_,
            missing_conditions + [~is_missing(df, name) for name in self.present],
        )


CUSTOMER_PATTERNS = {
    "no_active_no_fn": MissingPattern(["active", "fn"]),
    "no_active_with_fn": MissingPattern(["active"], present=["fn"]),
    "no_status_no_fn": MissingPattern(["club_member_status", "fn"]),
    "no_status_no_news": MissingPattern(
        ["club_member_status", "fashion_news_frequency"],
        sentinels={"fashion_news_frequency": ["NONE"]},
    ),
    "no_status_no_active": MissingPattern(["club_member_status", "active"]),
}


def filter_missing_pattern(df: DataFrame, pattern: MissingPattern) -> DataFrame:
    """Return the rows that match the pattern, with NaN converted to null."""
    return nan_to_null(df.filter(pattern.matches(df)))


def explode_missing_patterns(
    df: DataFrame, patterns: Mapping[str, MissingPattern]
) -> DataFrame:
    """Return each row once per ``pattern`` it matches, using a single scan."""
    matched_patterns = array_compact(
        array(*(when(pattern.matches(df), name) for name, pattern in patterns.items()))
    )
    return nan_to_null(df).select(
        explode(matched_patterns).alias("pattern"), *df.columns
    )


def count_missing_patterns(
    df: DataFrame, patterns: Mapping[str, MissingPattern]
) -> DataFrame:
    """Return the matching row count ``n`` for each ``pattern``, including patterns with no matches."""
    count_structs = (
        named_struct(pattern=name, n=count_if(pattern.matches(df)))
        for name, pattern in patterns.items()
    )
    return aggregate_to_rows(df, count_structs)
