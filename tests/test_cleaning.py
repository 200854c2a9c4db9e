import math
import re
from dataclasses import replace

import pytest

from mendwood.functions.dates import DateReading
from mendwood.functions.quoting import literal
from mendwood.functions.registry import register_functions
from mendwood.local import create_local_dataframe
from mendwood.operators import cleaning, quality
from mendwood.plans.cleaning import clean_profiles, rejected_profiles
from mendwood.profiles import PROFILES
from mendwood.spec import Kind, TableSpec
from tests.helpers import explain_plan, sorted_rows

UNPARSEABLE_DATE_FIELDS = (0, 0, 0, 0, 0)
INVALID_DATES = [
    "junk",
    "",
    None,
    "1/2/15",
    "1/2/15\t3:04",
    "1/2/1582 3:04",
    "1/2/5 3:04",
    "1/2/15 3:00004",
    "-1/2/15 3:04",
]
# Expected (epoch millis, hour, month, day of week, day of year) for each date string.
DATE_FIELDS = {
    DateReading.CALENDAR: {
        "10/26/15 12:40": (1445863200000, 12, 9, 2, 299),
        " 10/ 26/2015  12:40:59 PM": (1445863200000, 12, 9, 2, 299),
        "12/5/13 1:48": (1386208080000, 1, 11, 5, 339),
        "1/31/15 0:02": (1422662520000, 0, 0, 7, 31),
        "12/31/69 23:59": (-60000, 23, 11, 4, 365),
        "2/29/00 0:00": (951782400000, 0, 1, 3, 60),
        **dict.fromkeys(
            [
                *INVALID_DATES,
                "2/30/15 1:05",
                "13/1/15 1:05",
                "1/1/15 24:00",
                "1/1/15 0:60",
            ],
            UNPARSEABLE_DATE_FIELDS,
        ),
    },
    DateReading.SWAPPED: {
        "10/26/15 12:40": (1524744600000, 12, 3, 5, 116),
        "12/5/13 1:48": (1480900320000, 1, 11, 2, 340),
        "1/31/15 0:02": (1425340860000, 0, 2, 3, 62),
        "6/11/09 22:00": (1229033160000, 22, 11, 5, 346),
        "2/30/15 1:05": (1432947720000, 1, 4, 7, 150),
        **dict.fromkeys(INVALID_DATES, UNPARSEABLE_DATE_FIELDS),
    },
}


def apply_operator(spark, operator, texts):
    """Apply `operator` to the `value` column and return a mapping of each input string to its output."""
    df = create_local_dataframe(
        spark, [(text, text) for text in texts], "text string, value string"
    )
    return {row.text: row.value for row in operator(df, ["value"]).collect()}


def test_cast_numeric(spark):
    expected = {
        " 3 ": 3.0,
        "1e3": 1000.0,
        "-1": -1.0,
        "1.20E+03": 1200.0,
        ".5": 0.5,
        "+5.": 5.0,
        "\t7\r\n": 7.0,
    }
    expected |= dict.fromkeys(
        [
            None,
            "",
            "n/a",
            "12K",
            "1,204",
            "1 2",
            "\u00a03",
            "\x003",
            "1e999",
            "Infinity",
            ".",
        ]
    )
    actual = apply_operator(spark, cleaning.cast_numeric, [*expected, "NaN"])
    assert math.isnan(actual.pop("NaN"))
    assert actual == expected


def test_decode_hex(spark):
    expected = {
        "0084B4": 33972,
        "ffffff": 16777215,
        "000000000FF": 255,
        "+1A": 26,
        "-1A": -26,
        "-001a": -26,
    }
    expected |= {"7FFFFFFF": 2**31 - 1, "-80000000": -(2**31)}
    invalid = [
        "80000000",
        "-80000001",
        "F" * 20,
        "#FFFFFF",
        "0xFF",
        "9.90E+05",
        " FF",
        "FF\n",
        "+-1",
        "-",
        "",
        None,
    ]
    assert apply_operator(
        spark, cleaning.decode_hex, [*expected, *invalid]
    ) == expected | dict.fromkeys(invalid, 0)


def test_fills_missing_categories(spark):
    expected = {None: "Empty", "": "Empty", " ": " ", "London": "London"}
    assert apply_operator(spark, cleaning.fill_category, expected) == expected


@pytest.mark.parametrize("reading", DateReading)
def test_calendar_features(spark, reading):
    df = create_local_dataframe(spark, zip(DATE_FIELDS[reading]), "date string")
    features_df = cleaning.calendar_features(df, {"date": "date"}, reading)
    assert {row[0]: row[1:] for row in features_df.collect()} == DATE_FIELDS[reading]


@pytest.mark.parametrize("reading", DateReading)
def test_sql_functions_use_latest_registration(spark, reading):
    register_functions(spark)
    register_functions(spark, reading)
    result_df = create_local_dataframe(
        spark, zip(DATE_FIELDS[reading]), "d string"
    ).selectExpr(
        "d",
        "epoch_millis(d)",
        "hour_of_day(d)",
        "month_of_year(d)",
        "day_of_week(d)",
        "day_of_year(d)",
    )
    assert {row[0]: row[1:] for row in result_df.collect()} == DATE_FIELDS[reading]


@pytest.mark.parametrize(
    ("pivot_year", "years"), [(1940, [1940, 1998, 2039]), (2000, [2039, 2040, 2098])]
)
def test_two_digit_years_use_pivot_year(spark, pivot_year, years):
    df = create_local_dataframe(
        spark, [(f"6/15/{year} 0:00",) for year in (39, 40, 98)], "date string"
    )
    parsed_df = cleaning.parse_timestamps(df, {"date": "at"}, pivot_year=pivot_year)
    assert sorted_rows(parsed_df.selectExpr("year(at)")) == list(zip(years))


def test_cleaning_is_independent_of_ansi_mode(spark, awkward_dir):
    non_ansi_session = spark.newSession()
    non_ansi_session.conf.set("spark.sql.ansi.enabled", "false")
    assert sorted_rows(clean_profiles(non_ansi_session, awkward_dir)) == sorted_rows(
        clean_profiles(spark, awkward_dir)
    )


def test_error_lists_missing_columns(spark, awkward_dir):
    raw_df = spark.read.parquet(f"{awkward_dir}/raw_profiles.parquet").drop(
        "created", "gender"
    )
    with pytest.raises(ValueError, match="lacks required columns: gender, created"):
        cleaning.clean_table(raw_df, PROFILES)


def test_drop_incomplete_matches_dropna(spark):
    df = create_local_dataframe(
        spark,
        [(1.0, "a"), (math.nan, "b"), (None, "c"), (2.0, None), (3.0, "")],
        "x double, s string",
    )
    assert (
        sorted_rows(cleaning.drop_incomplete(df))
        == sorted_rows(df.dropna())
        == [(1.0, "a"), (3.0, "")]
    )


def test_every_row_is_either_cleaned_or_quarantined(spark, awkward_dir, tmp_path):
    raw_df = spark.read.parquet(f"{awkward_dir}/raw_profiles.parquet")
    rejected_profiles(spark, awkward_dir, str(tmp_path))
    quarantined_df = spark.read.parquet(f"{tmp_path}/rejected").select(raw_df.columns)
    valid_df = raw_df.join(clean_profiles(spark, awkward_dir), "row_id", "left_semi")
    assert sorted_rows(valid_df.unionByName(quarantined_df)) == sorted_rows(raw_df)


def test_supports_special_column_names_and_non_string_types(spark):
    spec = TableSpec(
        label="the.label",
        inputs={"a b": Kind.NUMBER, "it's": Kind.DATE, "zone": Kind.CATEGORY},
    )
    rows = [(1, 2, "1/1/70 1:00", 5), (None, 2, "", None), (1, None, None, None)]
    df = create_local_dataframe(
        spark, rows, "`the.label` int, `a b` int, `it's` string, zone int"
    )
    assert sorted_rows(cleaning.clean_table(df, spec)) == [
        (1, 2.0, "1/1/70 1:00", "5", 3_600_000, 1, 0, 5, 1)
    ]
    assert sorted_rows(
        quality.find_rejected_rows(df, spec).select("failed_columns")
    ) == [("a b,it's",), ("the.label",)]


def test_sql_string_literals_round_trip(spark):
    strings = ("it's", "\\", "\\n", "${spark.master}", "a\nb", "\\%", "\\u0041", "😀")
    assert tuple(spark.range(1).selectExpr(*map(literal, strings)).first()) == strings


@pytest.mark.parametrize("reading", DateReading)
def test_cleaning_runs_in_one_stage_with_codegen_and_predicate_pushdown(
    spark, sample_dir, reading
):
    raw_df = spark.read.parquet(f"{sample_dir}/raw_profiles.parquet")
    cleaned_df = cleaning.clean_table(raw_df, replace(PROFILES, date_reading=reading))
    plan = explain_plan(cleaned_df)
    assert "Exchange" not in plan and "Python" not in plan and "account_id" not in plan
    pushed_filters = re.search(r"PushedFilters: .*", plan)[0]
    assert "In(gender" in pushed_filters and "IsNotNull(description)" in pushed_filters
    # The JVM does not JIT-compile methods larger than 8,000 bytes.
    assert (
        max(
            map(
                int,
                re.findall(
                    r"maxMethodCodeSize:(\d+)", explain_plan(cleaned_df, "codegen")
                ),
            )
        )
        < 8000
    )
