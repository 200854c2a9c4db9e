"""Read and validate small uploaded CSV files with varying headers and line endings."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mendwood.operators import csv_files
from mendwood.operators.records import BACKSLASH
from mendwood.profiles import PROFILES
from mendwood.sources import text_files
from mendwood.sources.csv_reader import scan_csv_by_header
from mendwood.sources.tables import read_table
from mendwood.workspace import new_scratch_path

__all__ = [
    "scan_lines",
    "scan_csv",
    "scan_csv_backslash_escape",
    "infer_csv_types",
    "check_upload_headers",
]


def _read_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "upload_files")


def land_uploads(uploads: DataFrame, folder: str) -> str:
    """Write each upload to `<upload_id>.csv` in `folder` and return the folder path."""
    text_files.write_whole_files(
        uploads.selectExpr("concat(upload_id, '.csv') AS file", "body"), folder
    )
    return folder


def _land_in_new_folder(uploads: DataFrame, output_dir: str | None) -> str:
    """Land the uploads in a unique subfolder of `uploads` to isolate them from previous runs."""
    output_dir = output_dir or new_scratch_path(uploads.sparkSession, "landing")
    return land_uploads(uploads, f"{output_dir}/uploads/{uuid.uuid4().hex}")


def replace_file_with_upload_id(rows: DataFrame) -> DataFrame:
    """Replace the `file` column with the `upload_id` parsed from the landed file's name."""
    return rows.selectExpr(
        "CAST(substring_index(file, '.', 1) AS BIGINT) AS upload_id", "* EXCEPT (file)"
    )


def scan_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Land the uploads as files and read them as numbered lines.

    Returns one row per line, numbered from 1 in each upload. LF, CRLF and CR all end a line, even inside quotes.
    """
    # The body is already decoded, so a leading BOM is data. Double it because the reader strips the first one.
    escaped_body = F.regexp_replace("body", rf"\A{text_files.BYTE_ORDER_MARK}", "$0$0")
    folder = _land_in_new_folder(
        _read_uploads(spark, data_dir).withColumn("body", escaped_body), output_dir
    )
    return replace_file_with_upload_id(text_files.scan_lines(spark, folder))


def scan_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Land the uploads as files and extract the label and input columns using each file's header.

    Returns one row per record, with string values. Column order and case can vary between files, and missing
    columns are null.
    """
    files = text_files.read_whole_files(
        spark, _land_in_new_folder(_read_uploads(spark, data_dir), output_dir)
    )
    return csv_files.read_by_header(
        replace_file_with_upload_id(files), ["upload_id"], PROFILES.columns
    )


def scan_csv_backslash_escape(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read the uploads with Spark's built-in CSV reader and backslash escaping, as legacy loads did.

    Returns the same columns as `scan_csv`. A doubled quote can shift fields, which intentionally reproduces
    the legacy behavior.
    """
    folder = _land_in_new_folder(_read_uploads(spark, data_dir), output_dir)
    return replace_file_with_upload_id(
        scan_csv_by_header(spark, folder, PROFILES.columns, BACKSLASH)
    )


def infer_csv_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer a schema for the uploads from all values rather than a sample.

    Returns one row per column name, with the first of int, bigint, double, boolean and string that fits every
    value.
    """
    return csv_files.infer_types(_read_uploads(spark, data_dir))


def check_upload_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate upload headers before loading.

    Returns one row per upload. An upload is accepted if its header has the label and all input columns.
    Records with too few or too many fields are counted.
    """
    return csv_files.check_headers(
        _read_uploads(spark, data_dir), ["upload_id"], sorted(PROFILES.columns)
    )
