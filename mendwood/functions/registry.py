"""Register the cleaning rules as SQL functions."""

from pyspark.sql import SparkSession

from mendwood.functions import dates, scalars
from mendwood.functions.dates import DateReading


def register_functions(
    spark: SparkSession, date_mode: DateReading = DateReading.CALENDAR
) -> None:
    """Register the seven cleaning functions as temporary SQL functions. Each takes one string.

    They are `fill_category`, `decode_hex`, `epoch_millis`, `hour_of_day`, `month_of_year`,
    `day_of_week` and `day_of_year`, and none returns null or raises an error. Their bodies are SQL,
    which Spark inlines into the calling query. Registering again replaces them.
    """
    # Bind the date parts to a lambda variable so the regex is evaluated only once.
    timestamp = f"transform(array({dates.extract_date_parts('value')}), numbers -> {dates.timestamp_from_parts('numbers', date_mode)})[0]"
    bodies = {
        "fill_category": scalars.fill_missing_category("value"),
        "decode_hex": scalars.parse_hex_or_zero("value"),
    }
    for field in dates.CALENDAR_FIELDS:
        bodies["epoch_millis" if field == "epoch" else field] = (
            dates.extract_calendar_field(timestamp, field)
        )
    for name, body in bodies.items():
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(value STRING) RETURN {body}"
        )
