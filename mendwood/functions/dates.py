"""Slash dates such as `10/26/15 12:40`, and the calendar fields derived from them.

Everything is arithmetic on days since 1970, so results are in UTC whatever the session's zone is.
"""

from enum import Enum

from mendwood.functions.quoting import literal

DEFAULT_PIVOT_YEAR = 1940
FIRST_GREGORIAN_YEAR = 1583
SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR

CALENDAR_FIELDS = (
    "epoch",
    "hour_of_day",
    "month_of_year",
    "day_of_week",
    "day_of_year",
)

_NUMBER_GROUP = r"[ \t]*+(\d{1,4}+)"
_YEAR = r"[ \t]*+(?:(\d\d)|(\d{1,4}))"
# The last alternative matches unparseable input and leaves all capture groups empty.
_SLASH_DATE = rf"(?s)\A(?:{_NUMBER_GROUP}/{_NUMBER_GROUP}/{_YEAR} {_NUMBER_GROUP}:{_NUMBER_GROUP}(?!\d).*|.*)"


class DateReading(str, Enum):
    """Parsing mode for dates of the form `a/b/y h:e`."""

    CALENDAR = "calendar"
    """Month a, day b, minute e. Invalid dates and times parse as null."""

    SWAPPED = "swapped"
    """Minute a, day b, month e; out-of-range fields roll over. Earlier models were trained with this mode."""


def extract_date_parts(text: str) -> str:
    """Extract the leading date parts of `text` for `timestamp_from_parts`, ignoring trailing text such as seconds.

    The parts are a, b, two-digit year plus 100, full year, h and e. Neither year is set for unparseable input.
    """
    parts = f"split(regexp_replace({text}, {literal(_SLASH_DATE)}, '0$1 0$2 1$3 0$4 0$5 0$6'), ' ')"
    # Unlike an array cast, `transform` creates a codegen boundary. Without it, all cleaning logic would end up
    # in one generated method that is too large to JIT-compile and runs several times slower.
    return f"transform({parts}, run -> CAST(run AS INT))"


def timestamp_from_parts(
    parts: str, date_mode: DateReading, pivot_year: int = DEFAULT_PIVOT_YEAR
) -> str:
    """Build a timestamp from the output of `extract_date_parts`, or null if the parts are invalid.

    Two-digit years map to the 100-year window starting at `pivot_year`.
    """
    first_part, day, short_year, full_year, hour, last_part = (
        f"get({parts}, {i})" for i in range(6)
    )
    year = f"""CASE WHEN {short_year} >= 100 THEN {pivot_year} + ({short_year} - {pivot_year % 100}) % 100
                    WHEN {full_year} >= {FIRST_GREGORIAN_YEAR} THEN {full_year} END"""
    if DateReading(date_mode) is DateReading.CALENDAR:
        return f"try_make_timestamp_ltz({year}, {first_part}, {day}, {hour}, {last_part}, 0, 'UTC')"
    epoch_days = f"(unix_date(add_months(make_date({year}, 1, 1), {last_part} - 1)) + {day} - 1L)"
    return f"timestamp_seconds((({epoch_days} * 24 + {hour}) * 60 + {first_part}) * 60)"


def to_utc_date(timestamp: str) -> str:
    """Convert a timestamp to its UTC date."""
    return f"date_from_unix_date(CAST(floor(unix_seconds({timestamp}) / {SECONDS_PER_DAY}) AS INT))"


def extract_calendar_field(timestamp: str, field: str) -> str:
    """Extract one of `CALENDAR_FIELDS` from a timestamp, or 0 if the timestamp is null.

    The epoch is in milliseconds, January is month 0, and Sunday is weekday 1.
    """
    date = to_utc_date(timestamp)
    value = {
        "epoch": f"unix_millis({timestamp})",
        "hour_of_day": f"CAST(pmod(unix_seconds({timestamp}), {SECONDS_PER_DAY}) DIV {SECONDS_PER_HOUR} AS INT)",
        "month_of_year": f"month({date}) - 1",
        "day_of_week": f"dayofweek({date})",
        "day_of_year": f"dayofyear({date})",
    }[field]
    return f"coalesce({value}, 0)"
