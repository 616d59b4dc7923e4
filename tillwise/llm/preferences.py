"""Format preference pairs as one prompt and two masked completions, using only built-in Spark functions."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    format_string,
    greatest,
    length,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from tillwise.llm.expressions import integer_divide, text_or_empty
from tillwise.operators.joins import broadcast_if_small, join_lookup
from tillwise.session import materialize

_SIDES = ("chosen", "rejected")
_MASK_TYPE = "array<struct<start: bigint, end: bigint>>"


class ChatTemplate(NamedTuple):
    """Template that renders a turn as ``header`` (formatted with the role), followed by the text and ``footer``."""

    header: str = "<|im_start|>%s\n"
    footer: str = "<|im_end|>\n"
    trained_role: str = "assistant"
    unknown_role: str = "unknown"


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_row: int = 1024,
) -> DataFrame:
    """Pair two tables of turns ``(conv_id, turn, role, text)`` by ``conv_id`` and render each pair.

    The ``n_prompt_turns`` leading turns that match on role and text are rendered once, as ``prompt``. The remaining
    ``n_chosen_turns`` and ``n_rejected_turns`` become ``chosen`` and ``rejected``. The loss masks ``chosen_mask`` and
    ``rejected_mask`` list the end-exclusive code-point ranges of a completion to train on: the text and footer of the
    trained role's turns. A row is ``trainable`` if both masks are non-empty.

    A conversation whose turn numbers reach ``turns_per_row`` is split across rows by ``segment`` to avoid collecting
    it into a single row. Concatenate its segments to get the full prompt and completions.

    Null text is treated as empty, a null role as the template's unknown role and a null ``conv_id`` as a regular id.
    Turns are deduplicated and ordered by number, nulls first, then by role and text. A missing side gives an empty
    prompt and completion, and identical sides give two empty completions. Other columns are ignored. Empty input gives
    empty output.
    """
    turns = _turns(chosen, "chosen", template, turns_per_row).unionByName(
        _turns(rejected, "rejected", template, turns_per_row)
    )
    segments = join_lookup(
        _build_segments(turns), _first_divergent_segments(turns), "pair", "left"
    )
    n_prompt_turns = when(col("segment") > col("parting_segment"), 0).otherwise(
        col("n_common")
    )
    with_prompt_length = segments.withColumn("n_prompt_turns", n_prompt_turns)
    completions = {
        side: F.slice(side, col("n_prompt_turns") + 1, size(side)) for side in _SIDES
    }
    return with_prompt_length.select(
        "pair.conv_id",
        "segment",
        "n_prompt_turns",
        *(size(completions[side]).alias(f"n_{side}_turns") for side in _SIDES),
        _render_messages(F.slice("chosen", 1, col("n_prompt_turns")), template).alias(
            "prompt"
        ),
        *(_render_messages(completions[side], template).alias(side) for side in _SIDES),
        *(_mask(completions[side], template).alias(f"{side}_mask") for side in _SIDES),
    ).withColumn("trainable", (size("chosen_mask") > 0) & (size("rejected_mask") > 0))


def _turns(
    conversations: DataFrame, side: str, template: ChatTemplate, turns_per_row: int
) -> DataFrame:
    role = coalesce("role", lit(template.unknown_role))
    return conversations.select(
        struct("conv_id").alias("pair"),
        integer_divide(greatest("turn", lit(0)), turns_per_row).alias("segment"),
        lit(side).alias("side"),
        struct("turn", role.alias("role"), text_or_empty().alias("text")).alias(
            "message"
        ),
    )


def _build_segments(turns: DataFrame) -> DataFrame:
    """Collect both sides' turns per segment and compute the length of their common prefix."""
    message_lists = (
        collect_list(when(col("side") == side, col("message"))) for side in _SIDES
    )
    segments = turns.groupBy("pair", "segment").agg(
        *(
            array_distinct(sort_array(messages)).alias(side)
            for messages, side in zip(message_lists, _SIDES)
        )
    )
    turn_matches = zip_with(
        *_SIDES,
        lambda a, b: a["role"].eqNullSafe(b["role"]) & a["text"].eqNullSafe(b["text"]),
    )
    return segments.withColumn(
        "n_common",
        (array_position(array_append(turn_matches, False), False) - 1).cast("int"),
    )


def _first_divergent_segments(turns: DataFrame) -> DataFrame:
    """Find the first segment in which the sides differ, for the few pairs that span multiple segments."""
    multi_segment_pairs = materialize(
        turns.filter(col("segment") > 0).select("pair").distinct()
    )
    segments = _build_segments(
        join_lookup(turns, broadcast_if_small(multi_segment_pairs), "pair", "left_semi")
    )
    divergent = segments.filter(col("n_common") < greatest(*map(size, _SIDES)))
    return broadcast_if_small(
        materialize(
            divergent.groupBy("pair").agg(F.min("segment").alias("parting_segment"))
        )
    )


def _render_header(message: Column, template: ChatTemplate) -> Column:
    return format_string(template.header, message["role"])


def _render_messages(messages: Column, template: ChatTemplate) -> Column:
    rendered = transform(
        messages,
        lambda turn: concat(
            _render_header(turn, template), turn["text"], lit(template.footer)
        ),
    )
    return array_join(rendered, "")


def _mask(messages: Column, template: ChatTemplate) -> Column:
    def accumulate_ranges(acc: Column, message: Column) -> Column:
        start = acc["length"] + length(_render_header(message, template))
        end = start + length(message["text"]) + len(template.footer)
        extended = array_append(
            acc["ranges"], struct(start.alias("start"), end.alias("end"))
        )
        ranges = when(message["role"] == template.trained_role, extended).otherwise(
            acc["ranges"]
        )
        return struct(end.alias("length"), ranges.alias("ranges"))

    initial = struct(
        lit(0).cast("long").alias("length"), array().cast(_MASK_TYPE).alias("ranges")
    )
    return aggregate(messages, initial, accumulate_ranges, lambda acc: acc["ranges"])
