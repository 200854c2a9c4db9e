"""Jobs that clean the labelled profiles, apply individual cleaning rules and report on data quality."""

from pyspark.sql import DataFrame, SparkSession

from mendwood.functions import dates, scalars
from mendwood.functions.registry import register_functions
from mendwood.operators import cleaning, quality
from mendwood.plans.inputs import read_cleaned_profiles, raw_profiles
from mendwood.profiles import PROFILES
from mendwood.sources.tables import write_table
from mendwood.spec import Kind
from mendwood.workspace import new_scratch_path

__all__ = [
    "clean_profiles",
    "preview_cleaned",
    "cast_counts",
    "decode_colors",
    "parse_dates",
    "calendar_features",
    "sql_cleaning_functions",
    "rejected_profiles",
    "column_defect_report",
    "date_swap_impact",
]


def clean_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the raw labelled profiles and cast them to typed rows for training.

    A row requires a valid label, both texts, both dates and two numeric counts. Invalid colours and unparseable
    dates default to 0, and a missing time zone to `Empty`. Dates are parsed with month and minute swapped for
    compatibility with the saved models.
    """
    return read_cleaned_profiles(spark, data_dir)


def preview_cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic preview of the cleaned table: the ten rows with the lowest IDs.

    Type conversion runs only on these ten rows.
    """
    valid_df = raw_profiles(spark, data_dir).filter(cleaning.passes_cleaning(PROFILES))
    return cleaning.clean_table(
        cleaning.preview(valid_df, order_by=PROFILES.key), PROFILES
    )


def cast_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast both count columns to double, returning null for malformed values.

    Returns one row per profile. `is_usable` indicates whether the counts pass validation.
    """
    count_columns = PROFILES.of_kind(Kind.NUMBER)
    usable_condition = " AND ".join(
        f"{name} <> double('NaN')" for name in count_columns
    )
    cast_df = cleaning.cast_numeric(raw_profiles(spark, data_dir), count_columns)
    return cast_df.selectExpr(
        "row_id", *count_columns, f"coalesce({usable_condition}, false) AS is_usable"
    )


def decode_colors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode both hexadecimal colour columns to integers.

    Returns one row per profile. The `_valid` flags distinguish true black from the default 0 for invalid codes.
    """
    decoded_df = raw_profiles(spark, data_dir).selectExpr(
        "row_id",
        f"{scalars.parse_hex('link_color')} AS link",
        f"{scalars.parse_hex('sidebar_color')} AS sidebar",
    )
    return decoded_df.selectExpr(
        "row_id",
        "coalesce(link, 0) AS link_color",
        "coalesce(sidebar, 0) AS sidebar_color",
        "link IS NOT NULL AS link_valid",
        "sidebar IS NOT NULL AS sidebar_valid",
    )


def parse_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each profile date in both calendar and swapped modes for comparison.

    Returns one row per profile and date column. `10/26/15 12:40` parses to 26 October 2015 in `calendar_at`,
    but to minute 10 of month 40, which rolls over to April 2018, in `swapped_at`.
    """
    return quality.parse_dates_both_ways(
        raw_profiles(spark, data_dir), PROFILES.of_kind(Kind.DATE), PROFILES.key
    )


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the five date features under each parsing mode.

    Returns one row per profile, date column and mode. Features are in UTC and default to 0 for unparseable dates.
    """
    unpivot_expr = (
        "stack(2, 'swapped', swapped_at, 'calendar', calendar_at) AS (reading, instant)"
    )
    field_exprs = [
        f"{dates.extract_calendar_field('instant', field)} AS {field}"
        for field in dates.CALENDAR_FIELDS
    ]
    timestamps_df = parse_dates(spark, data_dir).selectExpr(
        "row_id", "date_column", unpivot_expr
    )
    return timestamps_df.selectExpr("row_id", "date_column", "reading", *field_exprs)


def sql_cleaning_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean profile values in Spark SQL using the registered functions.

    Returns one row per profile, without filtering. Values match those from `clean_profiles`.
    """
    register_functions(spark, PROFILES.date_reading)
    return spark.sql(
        """SELECT row_id,
                  fill_category(user_timezone) AS user_timezone,
                  decode_hex(link_color) AS link_color,
                  epoch_millis(tweet_created) AS epoch,
                  hour_of_day(tweet_created) AS hour_of_day,
                  month_of_year(tweet_created) AS month_of_year,
                  day_of_week(tweet_created) AS day_of_week,
                  day_of_year(tweet_created) AS day_of_year
           FROM {profiles}""",
        profiles=raw_profiles(spark, data_dir),
    )


def rejected_profiles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report the profiles that fail validation during cleaning.

    Returns one row per rejected profile, listing all failed columns. The `rejected` table also stores the raw
    values.
    """
    output_dir = output_dir or new_scratch_path(spark, "quarantine")
    rejected_df = quality.find_rejected_rows(raw_profiles(spark, data_dir), PROFILES)
    stored_df = write_table(rejected_df, f"{output_dir}/rejected")
    return stored_df.select(
        "row_id", "account_id", "gender", "failed_columns", "n_failed"
    )


def column_defect_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, empty, distinct and malformed values in each raw column.

    `n_defaulted` counts the rows that pass cleaning with a default substituted for the original value.
    """
    return quality.count_column_defects(raw_profiles(spark, data_dir), PROFILES)


def date_swap_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the impact of swapped date parsing to help decide whether to retrain without it.

    Returns one row per date column and calendar field, with the fraction of cleaned rows that would change.
    """
    return quality.count_date_parsing_differences(
        raw_profiles(spark, data_dir), PROFILES
    )
