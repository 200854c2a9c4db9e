"""Parallel detection of fragments (CSV records split across lines), for files and fragments of any length.

Whether a line completes a record depends on all lines since the previous record ended, so the rule is
inherently sequential. It is parallelized in three steps:

1. Split each file into blocks by line number range.
2. Summarize each block by its effect on any fragment that could be pending at its start.
   Summaries compose, so `exclusive_prefix_scan` finds the actual incoming fragment of each block, and
   then, in a reverse scan, the outcome of its outgoing fragment.
3. With both boundaries resolved, split each block independently into fragment pieces.

Only a fragment's two comma counts (see `comma_parity_counts`) determine where it ends, and it ends as soon
as either count alone would end it. A summary therefore needs one entry per value of each count, not per pair.
"""

from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from mendwood.functions.csv_text import comma_parity_counts
from mendwood.functions.quoting import identifier
from mendwood.local import broadcast_if_small
from mendwood.operators.block_scan import (
    END_OF_FILE,
    PendingFragment,
    iter_blocks,
    split_block,
    summarize_block,
)
from mendwood.operators.carry import Fold, exclusive_prefix_scan
from mendwood.workspace import checkpoint, materialize

BLOCK_LINES = 4096

_PENDING_TYPE = pa.struct({"even": pa.int32(), "odd": pa.int32(), "start": pa.int64()})
_ENDING_TYPE = pa.struct({"line_no": pa.int64(), "outcome": pa.string()})
_SUMMARY_TYPE = pa.list_(pa.struct({"pending": _PENDING_TYPE, "ending": _ENDING_TYPE}))
_PIECES_TYPE = pa.list_(
    pa.struct(
        {
            "start": pa.int64(),
            "outcome": pa.string(),
            "is_wide": pa.bool_(),
            "first": pa.int32(),
            "size": pa.int32(),
        }
    )
)

_NOTHING_PENDING = "struct(0 AS even, 0 AS odd, CAST(NULL AS BIGINT) AS start)"
_NO_ENDING = "CAST(NULL AS STRUCT<line_no BIGINT, outcome STRING>)"


@dataclass(frozen=True)
class Blocks:
    """File lines grouped into blocks of bounded size.

    Attributes:
        rows: One row per block with `file`, `position`, the sorted `lines`, and `pieces`. A piece is the part
            of a fragment within the block. It holds the fragment's `start` line number and `outcome`, the index
            of the piece's `first` line, its `size`, and `is_wide` if it completes a record with too many fields.
        span: An upper bound on the difference between two positions in a file; 0 if every file is one block.
    """

    rows: DataFrame
    span: int


def compute_line_stats(
    lines_df: DataFrame, file_column: str, with_text: bool
) -> DataFrame:
    """Materialize `file`, `line_no`, the `comma_parity_counts` fields and, if `with_text` is set, `line`.

    This is the only scan of the input, and the only time that a line's commas are counted.
    """
    comma_counts_sql = f"inline(array({comma_parity_counts('line')}))"
    return materialize(
        lines_df.selectExpr(
            f"{identifier(file_column)} AS file",
            "line_no",
            comma_counts_sql,
            *["line"] * with_text,
        ),
        "lines",
    )


def find_fragments(
    line_stats_df: DataFrame, min_fields: int, block_lines: int = BLOCK_LINES
) -> Blocks:
    """Group the output of `compute_line_stats` into blocks and split each block into fragment pieces.

    The text of complete lines is never shuffled.
    """
    min_commas = min_fields - 1
    layout = _choose_block_layout(line_stats_df, block_lines)
    blocks_df = _group_into_blocks(layout.lines, min_commas)
    if not layout.span:
        return Blocks(
            _with_pieces(blocks_df, _NOTHING_PENDING, f"'{END_OF_FILE}'", min_commas),
            span=0,
        )

    blocks_df = checkpoint(blocks_df)
    boundaries_df = checkpoint(
        _resolve_block_boundaries(
            _summarize_blocks(blocks_df, layout.first_position, min_commas), layout.span
        )
    )
    resolved_df = blocks_df.join(
        broadcast_if_small(boundaries_df), ["file", "position"], "left"
    )
    return Blocks(
        _with_pieces(resolved_df, "entering", "leaving", min_commas), layout.span
    )


class _BlockLayout(NamedTuple):
    """Lines tagged with their block `position`, the minimum position, and a bound on position differences per file."""

    lines: DataFrame
    first_position: int
    span: int


def _choose_block_layout(lines_df: DataFrame, block_lines: int) -> _BlockLayout:
    """Assign lines to blocks of at most `2 * block_lines` lines, or one block per file if none exceeds `block_lines`.

    Sparse line numbers, such as byte offsets, would leave blocks nearly empty. For such files the block width is
    scaled by the average gap, provided that a row count shows no block would exceed the size limit.
    """
    file_stats_df = lines_df.groupBy("file").agg(
        F.expr("count(*) AS n_lines"),
        F.expr("min(line_no) AS lowest"),
        F.expr("max(line_no) AS highest"),
    )
    if file_stats_df.where(f"n_lines > {block_lines}").isEmpty():
        return _BlockLayout(
            lines_df.withColumn("position", F.expr("0L")), first_position=0, span=0
        )

    line_range_sql = "(CAST(highest AS DECIMAL(20)) - lowest)"
    width_sql = f"CAST(least(floor({line_range_sql} / n_lines) * {block_lines}, {2**62}) AS BIGINT) AS width"
    candidate_widths_df = checkpoint(
        file_stats_df.selectExpr("file", width_sql).where(f"width > {block_lines}")
    )
    block_sizes_df = (
        lines_df.join(broadcast_if_small(candidate_widths_df), "file")
        .groupBy("file", F.expr("line_no DIV width"))
        .count()
    )
    oversized_df = block_sizes_df.where(f"count > {2 * block_lines}").select("file")
    widths_df = broadcast_if_small(
        checkpoint(candidate_widths_df.join(oversized_df, "file", "left_anti"))
    )

    width_sql = f"coalesce(width, {block_lines})"
    file_widths_df = file_stats_df.join(widths_df, "file", "left")
    bounds_df = file_widths_df.selectExpr(
        f"min(lowest DIV {width_sql})", f"max(floor({line_range_sql} / {width_sql}))"
    )
    first_position, max_span = bounds_df.first()
    positioned_df = lines_df.join(widths_df, "file", "left").withColumn(
        "position", F.expr(f"line_no DIV {width_sql}")
    )
    return _BlockLayout(positioned_df, first_position, int(max_span) + 1)


def _group_into_blocks(lines_df: DataFrame, min_commas: int) -> DataFrame:
    """Aggregate to one row per block, with its `lines` sorted by line number."""
    text_field_sql = (
        f", IF(even < {min_commas}, line, NULL) AS text"
        if "line" in lines_df.columns
        else ""
    )
    line_struct_sql = f"struct(line_no, even, odd, flips{text_field_sql})"
    return lines_df.groupBy("file", "position").agg(
        F.expr(f"sort_array(collect_list({line_struct_sql})) AS lines")
    )


def _fragment_line_shapes(min_commas: int) -> Column:
    """Select stats for lines that can affect a fragment: a block's first line, incomplete lines, and the line after each."""
    is_relevant_sql = f"index = 0 OR lines[index].even < {min_commas} OR get(lines, index - 1).even < {min_commas}"
    line_stats_sql = "struct(lines[index].line_no, lines[index].even, lines[index].odd, lines[index].flips, index)"
    return F.expr(
        f"transform(filter(sequence(0, size(lines) - 1), index -> {is_relevant_sql}), index -> {line_stats_sql})"
    )


def _summarize_blocks(
    blocks_df: DataFrame, first_position: int, min_commas: int
) -> DataFrame:
    @F.arrow_udf(from_arrow_type(_SUMMARY_TYPE))
    def summarize_block_udf(
        line_stats: pa.Array, may_have_incoming: pa.Array
    ) -> pa.Array:
        return pa.array(
            [
                summarize_block(*row, min_commas)
                for row in zip(iter_blocks(line_stats), may_have_incoming.to_pylist())
            ],
            _SUMMARY_TYPE,
        )

    summary_expr = summarize_block_udf(
        _fragment_line_shapes(min_commas), F.expr(f"position > {first_position}")
    )
    return blocks_df.select("file", "position", summary_expr.alias("value"))


def _with_pieces(
    blocks_df: DataFrame,
    incoming_fragment_sql: str,
    outgoing_outcome_sql: str,
    min_commas: int,
) -> DataFrame:
    @F.arrow_udf(from_arrow_type(_PIECES_TYPE))
    def split_block_udf(
        line_stats: pa.Array, pending: pa.Array, outcomes: pa.Array
    ) -> pa.Array:
        rows = zip(
            iter_blocks(line_stats),
            (PendingFragment(**fields) for fields in pending.to_pylist()),
            outcomes.to_pylist(),
        )
        return pa.array([split_block(*row, min_commas) for row in rows], _PIECES_TYPE)

    pieces_expr = split_block_udf(
        _fragment_line_shapes(min_commas),
        F.expr(incoming_fragment_sql),
        F.expr(outgoing_outcome_sql),
    )
    return blocks_df.select("file", "position", "lines", pieces_expr.alias("pieces"))


def _fragment_state_sql(pending: str, summary: str) -> str:
    """Build SQL for a fragment's next state from the summary entries for its two counts, using the earliest ending."""
    even_entry = f"{summary}[{pending}.even]"
    odd_entry = f"{summary}[IF({pending}.odd = 0, 0, size({summary}) DIV 2 - 1 + {pending}.odd)]"
    updated_pending = f"""struct(greatest({even_entry}.pending.even, {odd_entry}.pending.even) AS even,
                       greatest({even_entry}.pending.odd, {odd_entry}.pending.odd) AS odd,
                       coalesce({pending}.start, {even_entry}.pending.start) AS start)"""
    return f"""CASE least({even_entry}.ending.line_no, {odd_entry}.ending.line_no)
        WHEN {even_entry}.ending.line_no THEN {even_entry}
        WHEN {odd_entry}.ending.line_no THEN {odd_entry}
        ELSE struct({updated_pending} AS pending, {_NO_ENDING} AS ending) END"""


def _merge_summaries_sql(earlier: str, later: str) -> str:
    """Build SQL that merges the summaries of two consecutive line ranges."""
    return f"""zip_with({earlier}, transform({earlier}, trial -> {_fragment_state_sql("trial.pending", later)}),
        (trial, onward) -> struct(onward.pending AS pending, coalesce(trial.ending, onward.ending) AS ending))"""


def _resolve_block_boundaries(summaries_df: DataFrame, span: int) -> DataFrame:
    """Compute each block's incoming fragment (`entering`) and the outcome of its outgoing fragment (`leaving`)."""
    initial_state_sql = (
        f"array(struct({_NOTHING_PENDING} AS pending, {_NO_ENDING} AS ending))"
    )
    # Bitwise NOT reverses the order of the positions for the reverse scan.
    forward_scan_df = exclusive_prefix_scan(
        summaries_df, ["file"], span, Fold(initial_state_sql, _merge_summaries_sql)
    ).selectExpr(
        "file",
        "~position AS position",
        "carried[0].pending AS entering",
        f"({_fragment_state_sql('carried[0].pending', 'value')}).ending.outcome AS value",
    )
    next_outcome_fold = Fold(
        f"'{END_OF_FILE}'", lambda acc, outcome: f"coalesce({outcome}, {acc})"
    )
    reverse_scan_df = exclusive_prefix_scan(
        forward_scan_df, ["file"], span, next_outcome_fold
    )
    return reverse_scan_df.selectExpr(
        "file", "~position AS position", "entering", "carried AS leaving"
    )
