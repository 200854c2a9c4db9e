"""Test report jobs on a small synthetic dataset against hand-calculated results."""

import hashlib
import math

import pyarrow as pa
import pytest

from mendwood.plans.catalog import jobs
from mendwood.profiles import PROFILES
from tests import awkward_data
from tests.helpers import sorted_rows

TRAINING_IDS = [
    n
    for n in range(30)
    if int(hashlib.md5(f"46:{n}".encode()).hexdigest()[:8], 16) % 10_000 < 7000
]
A, B, C, D = TRAINING_IDS[:4]
TEST_ROW_ID = min(set(range(30)) - set(TRAINING_IDS))
DROPPED, GONE = -1, 999
CAT_BUCKET, EMPTY_TERM_BUCKET = 451, 372

# Month and minute are equal, so swapping them does not change the parsed dates. "the" is the only stop word.
DEFAULT_PROFILE = dict.fromkeys(
    ("fav_number", "tweet_count", "link_color", "sidebar_color"), "1"
) | {
    "created": "1/2/15 3:01",
    "tweet_created": "4/5/23 6:04",
    "text": "the",
    "description": "the",
    "user_timezone": "London",
}


def make_profile(row_id, account_id, gender, **overrides):
    return (
        DEFAULT_PROFILE
        | overrides
        | {"row_id": row_id, "account_id": account_id, "gender": gender}
    )


def make_prediction_row(
    model_id, row_id, label, predicted, probability, split_name="test"
):
    columns = (
        "model_id",
        "row_id",
        "label_index",
        "predicted_index",
        "probability",
        "split_name",
    )
    return dict(
        zip(columns, (model_id, row_id, label, predicted, probability, split_name))
    )


TABLES = {
    "raw_profiles": [
        make_profile(A, 1, "male", text="cat CAT"),
        make_profile(B, 1, "male", text="cat", user_timezone=None, link_color="#FFF"),
        make_profile(C, 2, "female", user_timezone="", created="2/30/15 1:05"),
        make_profile(D, 3, "brand", text=" cat", created="10/26/15 12:40"),
        make_profile(TEST_ROW_ID, 2, "female"),
        make_profile(
            DROPPED, 1, "Male", fav_number="n/a", description=None, link_color="x"
        ),
    ],
    "profile_feed": [
        make_profile(50, 1, None, text="cat"),
        *[make_profile(51, 1, "male", text="cat cat")] * 2,
    ],
    "stop_words": [{"word": "the"}],
    "model_catalog": [
        {"model_id": 1, "class_names": ["male", "female", "brand"]},
        {"model_id": 2, "class_names": ["female", "male", "brand"]},
    ],
    "prediction_log": [
        *[make_prediction_row(1, A, 0, 0, [1, 0, 0])] * 2,
        make_prediction_row(1, B, 0, 1, [0.1, 0.55, 0.35]),
        make_prediction_row(1, C, 1, 1, [0.2, 0.5, 0.3]),
        make_prediction_row(1, D, 2, None, None, "train"),
        make_prediction_row(1, GONE, 3, 2, [0, 0.1, 0.9]),
        make_prediction_row(2, A, 1, 1, [0, 1, 0]),
        make_prediction_row(2, B, 1, 1, [0, 1.5, 0]),
        make_prediction_row(2, C, 0, 2, [0.3, 0.3, 0.4]),
    ],
    "upload_files": [
        {
            "upload_id": 1,
            "body": ",".join(PROFILES.columns).upper()
            + '\r\n"two\nlines",,,,,,,,,\n\nshort\r,,,,,,,,,,',
        },
        {
            "upload_id": 2,
            "body": ",".join(PROFILES.columns)
            .replace("gender", " gender")
            .replace("text", "post"),
        },
        {"upload_id": 3, "body": None},
    ],
}

CAT_WEIGHT = math.log((5 + 1) / (3 + 1))

# Maps each job name to a filter condition and the expected rows in sorted order.
EXAMPLES = {
    "column_defect_report": (
        "n_null + n_empty + n_malformed > 0",
        [
            ("description", 1, 0, 1, 0, 0),
            ("fav_number", 0, 0, 2, 1, 0),
            ("gender", 0, 0, 4, 1, 0),
            ("link_color", 0, 0, 3, 2, 1),
            ("user_timezone", 1, 1, 2, 0, 2),
        ],
    ),
    "date_swap_impact": (
        "n_changed > 0",
        [
            ("created", "day_of_week", 5, 2, 0.4, 1),
            ("created", "day_of_year", 5, 2, 0.4, 1),
            ("created", "epoch", 5, 2, 0.4, 1),
            ("created", "hour_of_day", 5, 1, 0.2, 1),
            ("created", "month_of_year", 5, 2, 0.4, 1),
        ],
    ),
    "split_class_balance": (
        "true",
        [
            ("test", "female", 1, 1, 1.0, False),
            ("train", "brand", 1, 1, 0.25, False),
            ("train", "female", 1, 1, 0.25, False),
            ("train", "male", 2, 1, 0.5, True),
        ],
    ),
    "bucket_vocabulary": (
        "true",
        [
            ("text", EMPTY_TERM_BUCKET, 1, 1, "", 1),
            ("text", CAT_BUCKET, 1, 4, "cat", 4),
        ],
    ),
    "bucket_class_separation": (
        "true",
        [
            ("text", EMPTY_TERM_BUCKET, 1, 0, 0, 10 / 16, 1 / 3),
            ("text", CAT_BUCKET, 1, 0, 2, 10 / 16, 1 / 3),
        ],
    ),
    "feature_slot_summary": (
        f"slot = 3 + {CAT_BUCKET}",
        [
            ("brand", 454, 1, 1, CAT_WEIGHT, CAT_WEIGHT, CAT_WEIGHT),
            ("female", 454, 2, 0, 0, 0, 0),
            ("male", 454, 2, 2, CAT_WEIGHT, 2 * CAT_WEIGHT, 1.5 * CAT_WEIGHT),
        ],
    ),
    "feed_bucket_drift": (
        f"text_column = 'text' AND bucket_no IN (0, {EMPTY_TERM_BUCKET}, {CAT_BUCKET})",
        [
            ("text", 0, 0, 0, 2.0),
            ("text", EMPTY_TERM_BUCKET, 1, 0, 1.0),
            ("text", CAT_BUCKET, 3, 2, 1.5),
        ],
    ),
    "model_agreement": ("true", [(1, 2, 3, 1, 1, 1, 1, 0)]),
    "metrics_by_time_zone": (
        "true",
        [
            (1, "Empty", 2, 0.5, 1 / 3),
            (1, "London", 1, 1, 1),
            (2, "Empty", 2, 0.5, 0.5),
            (2, "London", 1, 1, 1),
        ],
    ),
    "account_majority_vote": (
        "true",
        [
            (1, 1, 0, "male", 2, 0.5),
            (1, 2, 1, "female", 1, 1),
            (2, 1, 1, "male", 2, 1),
            (2, 2, 2, "brand", 1, 1),
        ],
    ),
    "confidence_calibration": (
        "true",
        [
            (1, 5, 2, 0.525, 0.5, 0.5),
            (1, 9, 2, 0.95, 0.5, 0.5),
            (2, 4, 1, 0.4, 0, 0.5),
            (2, 9, 1, 1, 1, 1),
        ],
    ),
    "decode_predictions": (
        f"row_id IN ({A}, {D}, {GONE})",
        [
            (1, A, "test", "male", "male"),
            (1, D, "train", "brand", None),
            (1, GONE, "test", None, "brand"),
            (2, A, "test", "male", "male"),
        ],
    ),
    "check_upload_headers": (
        "true",
        [
            (1, 10, 3, 1, 1, "", True),
            (2, 10, 0, 0, 0, "gender,text", False),
            (3, 0, 0, 0, 0, ",".join(sorted(PROFILES.columns)), False),
        ],
    ),
}


@pytest.fixture(scope="module")
def tiny_dir(tmp_path_factory):
    schemas = {name: table.schema for name, table in awkward_data.make_tables().items()}
    tables = {
        name: pa.Table.from_pylist(rows, schemas[name]) for name, rows in TABLES.items()
    }
    return awkward_data.write_tables(tmp_path_factory.mktemp("tiny"), tables)


@pytest.mark.parametrize("name", EXAMPLES)
def test_job_returns_expected_rows(spark, tiny_dir, name):
    condition, expected = EXAMPLES[name]
    assert sorted_rows(jobs()[name](spark, tiny_dir).filter(condition)) == [
        pytest.approx(row) for row in expected
    ]


def test_preview_excludes_dropped_rows(spark, tiny_dir):
    preview_df = jobs()["preview_cleaned"](spark, tiny_dir).select(
        "row_id", "link_color", "user_timezone"
    )
    expected = [
        (A, 1, "London"),
        (B, 0, "Empty"),
        (C, 1, "Empty"),
        (D, 1, "London"),
        (TEST_ROW_ID, 1, "London"),
    ]
    assert sorted_rows(preview_df) == sorted(expected)
