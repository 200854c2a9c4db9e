"""Jobs that repair, parse and load the physical lines of large CSV exports into the cleaned profile table.

Each job reads lines from the `export_lines` table or the text files in `text_dir`. Records have the
26 standard fields unless the caller passes a different `layout`; the layout is never inferred from file headers.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from mendwood.operators import records, repair
from mendwood.operators.cleaning import clean_table
from mendwood.profiles import EXPORT_FIELDS, PROFILES
from mendwood.sources import text_files
from mendwood.sources.tables import read_table, write_table
from mendwood.workspace import new_scratch_path, materialize

__all__ = [
    "count_fields",
    "repair_export_files",
    "repair_lost_lines",
    "repair_audit",
    "parse_export_records",
    "csv_escape_impact",
    "load_clean_export",
]

# IDs in an export can be duplicated or invalid, so records are keyed by file and starting line number.
EXPORTED_PROFILES = replace(PROFILES, key=("file_id", "line_no"))


@dataclass(frozen=True)
class Export:
    """A CSV export's `lines` (`file_id`, `line_no`, `line`) and record `layout` (field names)."""

    lines: DataFrame
    layout: tuple[str, ...]

    @property
    def rules(self) -> repair.RepairRules:
        return repair.RepairRules(file="file_id", min_fields=len(self.layout))

    def repaired(self) -> DataFrame:
        return repair.repair_records(self.lines, self.rules)

    def parse(
        self,
        repaired_df: DataFrame,
        output_dir: str,
        escape: str = records.DOUBLED_QUOTE,
    ) -> DataFrame:
        """Parse stored, repaired records into raw profiles.

        With doubled-quote escaping, records with malformed quoting are also written to the `bad_records` table.
        """
        if escape == records.DOUBLED_QUOTE:
            write_table(
                records.find_badly_quoted_records(repaired_df, self.layout).hint(
                    "rebalance"
                ),
                f"{output_dir}/bad_records",
            )
        parsed_df = records.parse_records(
            repaired_df, self.layout, PROFILES.columns, escape
        )
        return parsed_df.select(*EXPORTED_PROFILES.key, "status", *PROFILES.columns)

    def load(self, output_dir: str, escape: str = records.DOUBLED_QUOTE) -> DataFrame:
        """Write the repaired files to `repaired`, and read them back as raw profiles.

        Each record keeps its line number as a leading field. Repaired records are single lines, so the
        files are splittable across tasks.
        """
        repaired_dir = f"{output_dir}/repaired"
        text_files.write_records(
            materialize(self.repaired(), "records"), repaired_dir, numbered=True
        )
        numbered_df = text_files.read_numbered_records(
            self.lines.sparkSession, repaired_dir, self.lines.schema["file_id"]
        )
        return self.parse(numbered_df, output_dir, escape)


def read_export(
    spark: SparkSession,
    data_dir: str,
    text_dir: str | None = None,
    layout: Sequence[str] = EXPORT_FIELDS,
) -> Export:
    """Read the `export_lines` table or, if `text_dir` is set, its files with their relative paths as file IDs."""
    if text_dir is None:
        return Export(read_table(spark, data_dir, "export_lines"), tuple(layout))
    return Export(
        text_files.scan_lines(spark, text_dir).withColumnRenamed("file", "file_id"),
        tuple(layout),
    )


def count_fields(
    spark: SparkSession,
    data_dir: str,
    text_dir: str | None = None,
    layout: Sequence[str] = EXPORT_FIELDS,
) -> DataFrame:
    """Count the fields in each export line and flag whether the line is complete.

    Returns one row per line. A comma is a delimiter only if it has an even number of quotes to its right. A line
    is complete if it has at least as many fields as the layout.
    """
    export = read_export(spark, data_dir, text_dir, layout)
    return repair.count_fields(export.lines, len(export.layout)).drop("line")


def repair_export_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    text_dir: str | None = None,
    layout: Sequence[str] = EXPORT_FIELDS,
) -> DataFrame:
    """Reassemble multiline export records into single lines.

    Writes the repaired files to `repaired` and returns the `records` table, which includes each record's
    starting position and source line count. Embedded line breaks are replaced with `<br>`.
    """
    output_dir = output_dir or new_scratch_path(spark, "repair")
    repaired_df = write_table(
        read_export(spark, data_dir, text_dir, layout).repaired(),
        f"{output_dir}/records",
    )
    text_files.write_records(repaired_df, f"{output_dir}/repaired")
    return repaired_df


def repair_lost_lines(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    text_dir: str | None = None,
    layout: Sequence[str] = EXPORT_FIELDS,
) -> DataFrame:
    """Write the lines dropped during repair to the `lost_lines` table.

    Each belongs to a partial record interrupted by a complete line (`displaced`) or truncated (`end_of_file`).
    Together with the repaired records, they account for every input line.
    """
    output_dir = output_dir or new_scratch_path(spark, "repair")
    export = read_export(spark, data_dir, text_dir, layout)
    return write_table(
        repair.find_dropped_lines(export.lines, export.rules),
        f"{output_dir}/lost_lines",
    )


def repair_audit(
    spark: SparkSession,
    data_dir: str,
    text_dir: str | None = None,
    layout: Sequence[str] = EXPORT_FIELDS,
) -> DataFrame:
    """Compute repair statistics per export file to identify producers of malformed records.

    Returns one row per file, with counts of complete, merged and dropped lines, records with extra fields, and
    the longest run of incomplete lines.
    """
    export = read_export(spark, data_dir, text_dir, layout)
    return repair.audit_files(export.lines, export.rules)


def parse_export_records(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    text_dir: str | None = None,
    layout: Sequence[str] = EXPORT_FIELDS,
) -> DataFrame:
    """Parse the repaired records into the label and nine input columns, all as strings.

    Returns one row per non-header record, with a `status` of `ok`, `wide` or `bad_quotes`. Records with
    `bad_quotes` have no parsed values, and their raw text is written to the `bad_records` table.
    """
    output_dir = output_dir or new_scratch_path(spark, "parse")
    export = read_export(spark, data_dir, text_dir, layout)
    return export.parse(
        write_table(export.repaired(), f"{output_dir}/records"), output_dir
    )


def csv_escape_impact(
    spark: SparkSession,
    data_dir: str,
    text_dir: str | None = None,
    layout: Sequence[str] = EXPORT_FIELDS,
) -> DataFrame:
    """Count the values that earlier loads misparsed by using backslash as the CSV escape character.

    Returns one row per column, to help decide whether models trained on those loads need retraining.
    """
    export = read_export(spark, data_dir, text_dir, layout)
    return records.count_escape_differences(
        export.repaired(), export.layout, PROFILES.columns
    )


def load_clean_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    text_dir: str | None = None,
    layout: Sequence[str] = EXPORT_FIELDS,
) -> DataFrame:
    """Repair, parse and clean an export, then write it to the `cleaned` table.

    Uses the same columns and rules as `clean_profiles`, but rows are keyed by file and starting line number.
    """
    output_dir = output_dir or new_scratch_path(spark, "load")
    raw_df = read_export(spark, data_dir, text_dir, layout).load(output_dir)
    return write_table(clean_table(raw_df, EXPORTED_PROFILES), f"{output_dir}/cleaned")
