"""Repair CSV records that were split across lines by embedded line breaks.

The input has one row per physical line: a file identifier column, `line_no` and `line`. Line
numbers define the order within a file and may have gaps. Lines are processed in that order:

- A line with at least `min_fields` fields is a complete record. Any pending fragment is dropped.
- A shorter line starts or extends the pending fragment. The fragment becomes a record as soon as
  its concatenated text has `min_fields` fields.
- A fragment that is still pending at the end of its file is dropped.

See `fragments` for how this is parallelized within a single file.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mendwood.functions.csv_text import field_count
from mendwood.functions.quoting import identifier, literal
from mendwood.operators.block_scan import JOINED
from mendwood.operators.carry import Fold, exclusive_prefix_scan
from mendwood.operators.fragments import (
    BLOCK_LINES,
    Blocks,
    find_fragments,
    compute_line_stats,
)

# Tracks the number of trailing short lines in a range, and whether the range contains a complete line.
_TRAILING_RUN = Fold(
    "struct(0L AS length, false AS is_broken)",
    lambda left, right: f"""IF({right}.is_broken, {right},
        struct({left}.length + {right}.length AS length, {left}.is_broken AS is_broken))""",
)


@dataclass(frozen=True)
class RepairRules:
    """Configuration for CSV record repair.

    Attributes:
        file: the name of the file identifier column.
        min_fields: the number of fields in a complete record.
        joiner: the string that replaces a line break inside a record.
        block_lines: the approximate number of lines per processing block. It does not affect the
            result; lower it if incomplete lines can be hundreds of kilobytes long.
    """

    file: str = "file_id"
    min_fields: int = 26
    joiner: str = "<br>"
    block_lines: int = BLOCK_LINES

    def __post_init__(self) -> None:
        if self.min_fields < 1 or self.block_lines < 1:
            raise ValueError("min_fields and block_lines must be positive.")
        if set(self.joiner) & set(',"\r\n'):
            raise ValueError(
                "The joiner must not hold a comma, a quote or a line break."
            )


def count_fields(
    lines_df: DataFrame, min_fields: int = RepairRules.min_fields, column: str = "line"
) -> DataFrame:
    """Add the `n_fields` and `is_complete` columns. Quoted commas do not count as delimiters."""
    counted_df = lines_df.withColumn(
        "n_fields", F.expr(field_count(identifier(column)))
    )
    return counted_df.withColumn("is_complete", F.expr(f"n_fields >= {min_fields}"))


def repair_records(
    lines_df: DataFrame, rules: RepairRules = RepairRules()
) -> DataFrame:
    """Return one row per record with its file, starting `line_no`, `n_lines` and `record` text."""
    joiner = literal(rules.joiner)
    line_stats_df = compute_line_stats(lines_df, rules.file, with_text=True)
    blocks = find_fragments(line_stats_df, rules.min_fields, rules.block_lines)
    repaired_df = _pieces(blocks, f"piece.outcome = '{JOINED}'").selectExpr(
        "file",
        "start",
        "position",
        "CAST(size(lines) AS BIGINT) AS n_lines",
        f"array_join(lines.text, {joiner}) AS text",
    )
    if blocks.span:
        repaired_df = repaired_df.groupBy("file", "start").agg(
            F.expr("sum(n_lines) AS n_lines"),
            F.expr(
                f"array_join(sort_array(collect_list(struct(position, text))).text, {joiner}) AS text"
            ),
        )
    file_col = identifier(rules.file)
    intact_df = line_stats_df.filter(f"even >= {rules.min_fields - 1}")
    return intact_df.selectExpr(
        f"file AS {file_col}", "line_no", "1L AS n_lines", "line AS record"
    ).unionByName(
        repaired_df.selectExpr(
            f"file AS {file_col}", "start AS line_no", "n_lines", "text AS record"
        )
    )


def find_dropped_lines(
    lines_df: DataFrame, rules: RepairRules = RepairRules()
) -> DataFrame:
    """Return the lines that belong to no record, with their fragment's first line number and the drop `reason`."""
    dropped_df = _pieces(
        _build_blocks(lines_df, rules, with_text=True), f"piece.outcome <> '{JOINED}'"
    )
    return dropped_df.selectExpr(
        "file", "start", "outcome", "inline(lines)"
    ).selectExpr(
        f"file AS {identifier(rules.file)}",
        "line_no",
        "text AS line",
        "start AS fragment_line_no",
        "outcome AS reason",
    )


def audit_files(lines_df: DataFrame, rules: RepairRules = RepairRules()) -> DataFrame:
    """Return per-file counts of intact, rejoined and dropped lines, and of records with too many fields."""
    blocks = _build_blocks(lines_df, rules, with_text=False)
    classified_df = blocks.rows.selectExpr(
        "*",
        f"filter(sequence(0, size(lines) - 1), i -> lines[i].even >= {rules.min_fields - 1}) AS whole",
        f"filter(pieces, piece -> piece.outcome = '{JOINED}') AS joined",
    )
    runs_sql = "zip_with(concat(array(-1), whole), concat(whole, array(size(lines))), (last, next) -> next - last - 1)"
    block_stats_df = classified_df.withColumn("runs", F.expr(runs_sql)).selectExpr(
        "file",
        "position",
        "size(lines) AS n_lines",
        "size(whole) AS n_whole",
        "size(filter(joined, piece -> piece.start >= lines[0].line_no)) AS n_joined",
        "aggregate(joined, 0, (total, piece) -> total + piece.size) AS n_joined_lines",
        f"""size(filter(lines, line -> line.even >= {rules.min_fields}))
            + size(filter(joined, piece -> piece.is_wide)) AS n_wide""",
        "runs[0] AS leading_run",
        "array_max(runs) AS longest_run",
        "struct(CAST(element_at(runs, -1) AS BIGINT) AS length, size(whole) > 0 AS is_broken) AS value",
    )
    return (
        exclusive_prefix_scan(block_stats_df, ["file"], blocks.span, _TRAILING_RUN)
        .groupBy(F.col("file").alias(rules.file))
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("n_lines", "n_whole", "n_joined", "n_joined_lines")
            ),
            F.expr("sum(n_lines - n_whole - n_joined_lines) AS n_lost_lines"),
            F.expr("sum(n_wide) AS n_wide"),
            F.expr(
                "max(greatest(longest_run, carried.length + leading_run)) AS longest_short_run"
            ),
        )
    )


def _build_blocks(lines_df: DataFrame, rules: RepairRules, with_text: bool) -> Blocks:
    return find_fragments(
        compute_line_stats(lines_df, rules.file, with_text),
        rules.min_fields,
        rules.block_lines,
    )


def _pieces(blocks: Blocks, condition: str) -> DataFrame:
    """Explode blocks into one row per piece matching `condition`, with that piece's slice of `lines`."""
    piece_sql = "struct(piece.start, piece.outcome, slice(lines, piece.first + 1, piece.size) AS lines)"
    return blocks.rows.selectExpr(
        "file",
        "position",
        f"inline(transform(filter(pieces, piece -> {condition}), piece -> {piece_sql}))",
    )
