"""Apply a chat template to a table of conversation turns and compute the loss mask."""

from dataclasses import replace

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from orderlake.functions.columns import evaluate_once
from orderlake.llm.chat_templates import Template, Turn, render
from orderlake.llm.frames import KeyFilter, materialize_and_count
from orderlake.operators.skew import OrderedGroups, group_sum, sum_before
from orderlake.session import ship_library

TURNS_PER_SEGMENT = 128
OVERLAP_TURNS = 2
SEGMENTS_PER_BATCH = 256

_MAX_TURN_INDEX = 2**63 - 1
_SPAN_SCHEMA = "role string, start long, content_start long, content_end long, end long"
_RENDERING_SCHEMA = (
    f"text string, spans array<struct<{_SPAN_SCHEMA}>>, rewrites_history boolean"
)


def format_conversations(
    turns_df: DataFrame,
    template: Template,
    loss_role: str = "assistant",
    segment_turns: int = TURNS_PER_SEGMENT,
) -> DataFrame:
    """Render ``turns_df`` (conv_id, turn, role, text) with a template that maps turns to text.

    Returns ``conv_id``, ``segment``, ``n_segments``, the formatted ``text``, per-turn ``spans``,
    ``rewrites_history``, and ``loss_mask``, the content spans of the ``loss_role`` turns.

    Each conversation yields one row unless it exceeds ``segment_turns`` turns. Longer ones are
    split into segments that are distributed across the cluster and concatenate in order to the full
    text. Each segment after the first is rendered with the previous two turns as context, so the
    result is exact for templates with a lookback of at most two turns.

    Turns are sorted by number (nulls last), then by role and text. Duplicate rows are kept. Null
    roles and texts are treated as empty, and rows with a null ``conv_id`` form one conversation.
    """
    if segment_turns < OVERLAP_TURNS:
        raise ValueError(f"A segment must hold at least {OVERLAP_TURNS} turns.")
    turns_df = turns_df.select(
        "conv_id",
        F.coalesce(F.col("turn").cast("long"), F.lit(_MAX_TURN_INDEX)).alias("turn"),
        *(F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")),
    )
    ship_library(turns_df.sparkSession)
    segments_df = _group_turns_by_segment(turns_df, segment_turns)
    rendered_df = segments_df.withColumn(
        "rendering", evaluate_once(_render_segments(template))
    )
    loss_spans = F.filter("rendering.spans", lambda span: span.role == loss_role)
    loss_mask = F.transform(loss_spans, _content).alias("loss_mask")
    return rendered_df.select(
        "conv_id", "segment", "n_segments", "rendering.*", loss_mask
    )


def _content(span: Column) -> Column:
    return F.struct(span.content_start.alias("start"), span.content_end.alias("end"))


def _group_turns_by_segment(turns_df: DataFrame, segment_turns: int) -> DataFrame:
    """Collect each segment's turns into a sorted array. Short conversations need one shuffle."""
    key = F.xxhash64("conv_id")
    counts_df = turns_df.groupBy(key.alias("key")).count()
    long_keys_df, n_long_keys = materialize_and_count(
        counts_df.where(F.col("count") > segment_turns), "long-conversations"
    )
    long_key_filter = KeyFilter.of(long_keys_df, "key")
    single_segment_cols = {
        "segment": F.lit(0).cast("long"),
        "n_segments": F.lit(1).cast("long"),
    }
    segmented_df = long_key_filter.ruled_out(turns_df, key).withColumns(
        single_segment_cols
    )
    if n_long_keys:
        segmented_df = segmented_df.unionByName(
            _assign_segments(long_key_filter.possible(turns_df, key), segment_turns)
        )
    sorted_turns = F.sort_array(F.collect_list(F.struct("turn", "role", "text")))
    return segmented_df.groupBy("conv_id", "segment", "n_segments").agg(
        sorted_turns.alias("turns")
    )


def _assign_segments(turns_df: DataFrame, segment_turns: int) -> DataFrame:
    """Assign turns to segments, repeating each segment's last turns in the next as overlap."""
    groups = OrderedGroups.of(turns_df, ["conv_id"], [F.col("turn")])
    # Slice boundaries fall between turn numbers, so ties can be broken within each slice.
    groups = replace(groups, order=[F.col("turn"), F.col("role"), F.col("text")])
    indexed_df = groups.with_running(
        place=sum_before(F.lit(1)), total=group_sum(F.lit(1))
    ).rows
    last_segment = F.floor((F.col("total") - 1) / segment_turns)
    overlap_segment = F.least(
        F.floor((F.col("place") + OVERLAP_TURNS) / segment_turns), last_segment
    )
    segment = F.explode(
        F.sequence(F.floor(F.col("place") / segment_turns), overlap_segment)
    )
    return indexed_df.select(
        *turns_df.columns,
        segment.alias("segment"),
        (last_segment + 1).alias("n_segments"),
    )


def _render_segments(template: Template) -> Column:
    data_type = DataType.fromDDL(_RENDERING_SCHEMA)
    arrow_type = to_arrow_type(data_type)

    def render_segment(turns: list[dict], segment: int) -> dict:
        rendering = render(
            template, [Turn(turn["role"], turn["text"]) for turn in turns]
        )
        return vars(rendering.without_first(OVERLAP_TURNS) if segment else rendering)

    def render_batch(turns: pa.Array, segments: pa.Array) -> pa.Array:
        chunks = []
        for start in range(0, len(turns), SEGMENTS_PER_BATCH):
            rows = slice(start, start + SEGMENTS_PER_BATCH)
            rendered = map(
                render_segment, turns[rows].to_pylist(), segments[rows].to_pylist()
            )
            chunks.append(pa.array(list(rendered), arrow_type))
        return pa.concat_arrays(chunks)

    return F.arrow_udf(render_batch, data_type)("turns", "segment")
