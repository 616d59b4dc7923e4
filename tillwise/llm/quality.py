"""Quality filters with adaptive thresholds per language and source, using only built-in Spark functions.

A threshold tuned for English prose rejects German compounds or table-heavy sources. Each signal therefore gets a
quantile sketch per language and source, and a document is rejected when it lies far outside its group's quartiles.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    col,
    collect_list,
    concat_ws,
    explode,
    flatten,
    get,
    greatest,
    inline,
    length,
    lit,
    map_from_entries,
    min_by,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from tillwise.llm import quantile_sketch
from tillwise.llm.expressions import WORD_PATTERN, let, text_or_empty, words
from tillwise.llm.rows import drop_rows, row_key
from tillwise.operators.joins import broadcast_if_small, join_lookup
from tillwise.session import materialize

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
REPEAT_WINDOW = 5


class Signal(NamedTuple):
    """A quality signal, defined as the ratio of two counts from ``measure``.

    ``least_spread`` is a lower bound on the interquartile range (IQR). Without it, a group in which most documents
    have no symbols would reject every document that has one.
    """

    name: str
    count: str
    per: str
    least_spread: float
    two_sided: bool = False


SIGNALS = (
    Signal("word_length", "word_chars", "n_words", 1.0, two_sided=True),
    Signal("symbols", "n_symbols", "n_words", 0.03),
    Signal("capitals", "n_capitals", "word_chars", 0.08),
    Signal("duplicate_lines", "n_dup_lines", "n_lines", 0.15),
)


def measure(docs: DataFrame) -> DataFrame:
    """Return each row's ``row_key``, ``doc_id``, ``lang``, ``source``, quality counts and ``base_failed`` flag."""
    text = text_or_empty()
    tokenized = docs.select(
        row_key(docs),
        "doc_id",
        "lang",
        "source",
        text.alias("text"),
        words(text).alias("words"),
        F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
    )
    counts = {
        "n_words": size("words"),
        "word_chars": length(array_join("words", "")),
        "n_symbols": regexp_count("text", lit("[#*$%&|<>]")),
        "n_capitals": regexp_count("text", lit(r"\p{Lu}")),
        "n_lines": size("lines"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(col("words")),
    }
    metrics = tokenized.withColumns(
        {name: count.cast("long") for name, count in counts.items()}
    )
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEATED_PERCENT * col("n_words")
    return metrics.drop("text", "words", "lines").withColumn(
        "base_failed", (col("n_words") < MIN_WORDS) | is_repetitive
    )


def _count_repeated_words(all_words: Column) -> Column:
    """Count the words covered by an n-gram that occurs more than once in the text."""
    starts = sequence(lit(0), size(all_words) - REPEAT_WINDOW)

    def ngram_at(start: Column) -> list[Column]:
        return [all_words[start + offset] for offset in range(REPEAT_WINDOW)]

    def build_ngram_entry(start: Column) -> Column:
        return struct(
            concat_ws(" ", *ngram_at(start)).alias("window"), start.alias("start")
        )

    def count_covered_words(sorted_ngrams: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            return entry["window"].isin(
                get(sorted_ngrams, index - 1)["window"],
                get(sorted_ngrams, index + 1)["window"],
            )

        duplicate_starts = F.filter(sorted_ngrams, is_duplicate)["start"]
        positions = transform(
            duplicate_starts, lambda start: sequence(start, start + (REPEAT_WINDOW - 1))
        )
        return size(array_distinct(flatten(positions)))

    # Distinct hashes imply distinct n-grams, so most texts can skip the sort.
    n_hashes = size(
        array_distinct(transform(starts, lambda start: xxhash64(*ngram_at(start))))
    )
    return (
        when(size(all_words) <= REPEAT_WINDOW, 0)
        .when(n_hashes > size(all_words) - REPEAT_WINDOW, 0)
        .otherwise(
            let(sort_array(transform(starts, build_ngram_entry)), count_covered_words)
        )
    )


def sketch_signals(
    metrics: DataFrame, signals: Sequence[Signal] = SIGNALS
) -> DataFrame:
    """Build a quantile sketch per ``lang``, ``source`` and ``signal``. Sketches of several corpora can be unioned."""
    values = [
        struct(lit(signal.name).alias("signal"), _signal_value(signal).alias("value"))
        for signal in signals
    ]
    long_form = metrics.select("lang", "source", inline(array(*values)))
    return quantile_sketch.sketch(long_form, ["lang", "source", "signal"], "value")


def _signal_value(signal: Signal) -> Column:
    return try_divide(col(signal.count), col(signal.per))


def group_quartiles(sketches: DataFrame, min_documents: int) -> DataFrame:
    """Return a map from each signal to its ``q1`` and ``q3`` for every ``group`` of language and source.

    A group with fewer than ``min_documents`` falls back to its language's quartiles, or to the global quartiles if the
    language is also too small.
    """
    lang = col("lang")
    source = col("source")
    null = lit(None)
    scopes = array(
        *(
            struct(
                lit(level).alias("width"),
                scope_lang.alias("lang"),
                scope_source.alias("source"),
            )
            for level, (scope_lang, scope_source) in enumerate(
                [(lang, source), (lang, null), (null, null)]
            )
        )
    )
    scoped = sketches.select(
        "*", struct(lang, source).alias("group"), explode(scopes).alias("scope")
    )
    keys = ["scope", "signal"]
    quartiles = quantile_sketch.quantiles(
        quantile_sketch.merge(scoped, keys), keys, {"q1": 0.25, "q3": 0.75}
    )
    eligible = quartiles.filter((col("n") >= min_documents) | (col("scope.width") == 2))
    by_signal = map_from_entries(collect_list(struct("signal", struct("q1", "q3"))))
    candidates = join_lookup(
        scoped.select("group", "scope").distinct(),
        eligible.groupBy("scope").agg(by_signal.alias("quartiles")),
        "scope",
    )
    return candidates.groupBy("group").agg(
        min_by("quartiles", "scope.width").alias("quartiles")
    )


def evaluate_quality(
    docs: DataFrame,
    signals: Sequence[Signal] = SIGNALS,
    iqr_multiplier: float = 3.0,
    min_documents: int = 50,
) -> DataFrame:
    """Return the columns of ``measure`` plus each row's ``outlying`` signals and ``kept`` flag.

    A row is kept if it passes the base rules and no signal lies more than ``iqr_multiplier`` IQRs beyond its group's
    quartiles. Bounds are inclusive, and texts are evaluated in full. Null text is treated as empty and fails the base
    rules; a null language or source is treated as a regular value. Duplicate rows are counted and returned separately.
    Other columns are ignored. Empty input gives empty output.
    """
    metrics = materialize(measure(docs))
    quartiles = materialize(
        group_quartiles(sketch_signals(metrics, signals), min_documents)
    )
    grouped = metrics.withColumn("group", struct("lang", "source"))
    outlier_signals = array_compact(
        array(
            *(
                when(_is_outlier(signal, iqr_multiplier), signal.name)
                for signal in signals
            )
        )
    )
    evaluated = join_lookup(
        grouped, broadcast_if_small(quartiles), "group", "left"
    ).withColumn("outlying", outlier_signals)
    passes_checks = ~col("base_failed") & (size("outlying") == 0)
    return evaluated.select(*metrics.columns, "outlying", passes_checks.alias("kept"))


def _is_outlier(signal: Signal, iqr_multiplier: float) -> Column:
    q1, q3 = (col("quartiles")[signal.name][name] for name in ("q1", "q3"))
    margin = iqr_multiplier * greatest(q3 - q1, lit(signal.least_spread))
    is_above = _signal_value(signal) > q3 + margin
    return (
        is_above | (_signal_value(signal) < q1 - margin)
        if signal.two_sided
        else is_above
    )


def drop_low_quality(docs: DataFrame, **options) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, with all their original columns."""
    return drop_rows(docs, evaluate_quality(docs, **options).filter(~col("kept")))
