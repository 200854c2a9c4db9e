"""Export layout, class labels and feature vector definition for social media profiles."""

from mendwood.functions.dates import DateReading
from mendwood.spec import Kind, TableSpec

# The fields of an export record, in file order.
EXPORT_FIELDS = (
    "row_id",
    "account_id",
    "handle",
    "batch_code",
    "review_state",
    "review_count",
    "reviewed_at",
    "gender",
    "label_confidence",
    "created",
    "description",
    "fav_number",
    "follower_count",
    "link_color",
    "sidebar_color",
    "avatar_url",
    "verified",
    "lang",
    "text",
    "repost_count",
    "coordinates",
    "tweet_count",
    "tweet_created",
    "client_app",
    "place",
    "user_timezone",
)

# Classes, inputs, feature order and date parsing mode must match the saved profile models.
# `fav_number` is not a feature, but rows are dropped if it is not numeric.
PROFILES = TableSpec(
    key=("row_id",),
    label="gender",
    classes=("male", "female", "brand"),
    inputs={
        "fav_number": Kind.NUMBER,
        "link_color": Kind.HEX,
        "sidebar_color": Kind.HEX,
        "text": Kind.TEXT,
        "tweet_count": Kind.NUMBER,
        "created": Kind.DATE,
        "tweet_created": Kind.DATE,
        "user_timezone": Kind.CATEGORY,
        "description": Kind.TEXT,
    },
    date_prefixes={"created": "account_created"},
    date_reading=DateReading.SWAPPED,
    features=(
        "link_color",
        "sidebar_color",
        "tweet_count",
        "text",
        "description",
        "user_timezone",
        "tweet_created_day_of_week",
        "tweet_created_month_of_year",
        "tweet_created_hour_of_day",
        "tweet_created_epoch",
        "tweet_created_day_of_year",
        "account_created_month_of_year",
        "account_created_hour_of_day",
        "account_created_epoch",
        "account_created_day_of_year",
        "account_created_day_of_week",
    ),
)
