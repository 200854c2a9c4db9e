"""Generate a small, fully synthetic test dataset that consists mostly of edge cases."""

import csv
import io
import random
import re
from datetime import UTC, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from mendwood.profiles import EXPORT_FIELDS

START = datetime(2024, 2, 27, tzinfo=UTC)
CLASSES = ["male", "female", "brand"]

LABELS = CLASSES * 8 + [None, "", "Male", " brand", "unknown"]
COUNTS = ["7", "0", "-1", " 12 ", "\t3\n", "1.20E+03", ".5", "5.", "+9"] * 6
COUNTS += [None, "", "NaN", "n/a", "1,204", "٣", "1e"]
COLORS = [
    "0084b4",
    "FFF",
    "-1A",
    "+1A",
    "0",
    "-0",
    "7FFFFFFF",
    "-80000000",
    "000000000FF",
    "80000000",
    "F" * 20,
]
COLORS += [None, "", "-", "#FFFFFF", "0xFF", " FF", "FF\n", "9.90E+05", "ＦＦ"]
DATES = [
    "10/26/15 12:40",
    "2/30/15 1:05",
    "1/2/98 3:04",
    "12/31/39 23:59",
    "1/1/40 0:00",
    "2/29/2000 0:00",
]
DATES += [" 3/\t4/ 21  5: 06", "26/10/15 24:60", "0/0/00 0:0"]
DATES += ["1/1/1583 0:0", "1/1/1582 0:0", "1/1/015 1:1", "1/1/5 1:1"]
DATES += [
    "9999/9999/2000 9999:9999",
    "1/1/15 1:12345",
    "1/1/15 1:02:03 PM",
    "1/1/15 1:02\nx",
    "1/1/15\t1:02",
    "",
    None,
]
WORDS = [
    "The",
    "the,",
    "CAT",
    "cat",
    "don't",
    "ÉTÉ",
    "İstanbul",
    "ΟΔΟΣ",
    "straße",
    "日本語",
    "😀",
    "a\u00a0b",
    "x<br>y",
]
WORDS += [
    '"hi"',
    '12"',
    "a,b",
    "\\o/",
    "${x}",
    "",
    "\n",
    "\t",
    "\r\n",
    "\x0b",
    "\u2028",
]
ZONES = ["London"] * 6 + [
    "london",
    "London ",
    " ",
    "Empty",
    "Émpty",
    "\uffee",
    "😀",
    "it's",
    "",
    None,
    None,
]


def _random_text(rng):
    return (
        None
        if rng.random() < 0.05
        else " ".join(rng.choices(WORDS, k=rng.choice([0, 1, 2, 5, 9])))
    )


def _random_profile(rng, row_id):
    return {
        "row_id": row_id,
        "account_id": rng.choice([1, 1, 1, -4, 2**40, *range(10, 16)]),
        "gender": rng.choice(LABELS),
        "fav_number": rng.choice(COUNTS),
        "link_color": rng.choice(COLORS),
        "sidebar_color": rng.choice(COLORS),
        "text": _random_text(rng),
        "tweet_count": rng.choice(COUNTS),
        "created": rng.choice(DATES),
        "tweet_created": rng.choice(DATES),
        "user_timezone": rng.choice(ZONES),
        "description": (
            None if rng.random() < 0.1 else f"everywhere {_random_text(rng)}"
        ),
    }


def _random_timestamps(rng, event_time_col):
    """Return a random event time, which may be null or before 1970, and an arrival time."""
    event_time = START + timedelta(
        hours=rng.randrange(0, 24 * 9, 12), seconds=rng.choice([0, 0, -1, 3599])
    )
    arrival_time = event_time + timedelta(seconds=rng.choice([1, 3600, 3601, 500_000]))
    reported_time = rng.choice(
        [event_time] * 12 + [None, datetime(1969, 12, 31, 23, 30, tzinfo=UTC)]
    )
    return {event_time_col: reported_time, "received_at": arrival_time}


def _with_duplicates(rng, rows):
    """Return the rows shuffled and with duplicates, skewed so that one row makes up about a third of the result."""
    result = rows + rng.sample(rows, len(rows) // 10) + rows[:1] * (len(rows) // 2)
    rng.shuffle(result)
    return result


def _make_raw_profiles(rng):
    rows = [_random_profile(rng, row_id) for row_id in range(-20, 380)]
    # Use enough distinct words to force a dense feature vector.
    long_text = " ".join(f"w{i}" for i in range(5000)) + " everywhere"
    valid_fields = {
        "gender": "brand",
        "fav_number": "1",
        "tweet_count": "0",
        "created": "",
        "tweet_created": "",
    }
    return [
        *rows,
        _random_profile(rng, 2**62)
        | valid_fields
        | {"text": long_text, "description": long_text},
    ]


def _make_profile_feed(rng):
    rows = [
        _random_profile(rng, row_id) | _random_timestamps(rng, "observed_at")
        for row_id in range(300, 450)
    ]
    for row in rows[::9]:
        row["user_timezone"] = "Atlantis"
    return _with_duplicates(rng, rows)


def _to_csv(rows, line_terminator="\n", quoting=csv.QUOTE_MINIMAL):
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_terminator, quoting=quoting).writerows(rows)
    return buffer.getvalue()


def _random_record(rng, header=EXPORT_FIELDS):
    extra_fields = {
        "verified": rng.choice(["TRUE", "false"]),
        "review_count": "-2147483648",
        "repost_count": "2147483648",
    }
    values = (
        _random_profile(rng, rng.randrange(1000))
        | extra_fields
        | {"follower_count": "9223372036854775808"}
    )
    return [values.get(name.lower()) for name in header]


def _make_export_lines(rng):
    rows = []
    for file_id, first_line_no, gaps in [
        (-1, -5000, [1]),
        (7, 1, [1, 1, 900, 5000]),
        (2**50, 2**40, [1, 3000]),
    ]:
        lines = [",".join(EXPORT_FIELDS)]
        for _ in range(90):
            record = _to_csv(
                [_random_record(rng)],
                quoting=rng.choice([csv.QUOTE_MINIMAL] * 3 + [csv.QUOTE_ALL]),
            )[:-1]
            malformed = [
                record[: rng.randrange(len(record))],
                record + ",x,y",
                'a"b"' + record,
                "",
                "log line",
                lines[0],
            ]
            lines += re.split(r"\r\n|\r|\n", rng.choice([record] * 14 + malformed))
        line_no = first_line_no
        for line in [*lines, "cut,off"]:
            rows.append({"file_id": file_id, "line_no": line_no, "line": line})
            line_no += rng.choice(gaps)
    rows.append({"file_id": 8, "line_no": 1, "line": ""})
    rng.shuffle(rows)
    return rows


def _make_upload_files(rng):
    nonstandard_header = ["GENDER", "text", "Text", " created", "no,te"]
    headers = [
        EXPORT_FIELDS,
        sorted(EXPORT_FIELDS),
        nonstandard_header,
        EXPORT_FIELDS[:-1],
    ]
    bodies = [None, "", "\n", "\r\n\r", "gender,unused"]
    bodies += ["gender\n\nmale\r\rbrand", 'text\n""\n \n', "\ufeffa\u2028b\x85\n"]
    for header in headers * 3:
        records = [
            (_random_record(rng, header) + ["x"])[
                : len(header) + rng.choice([0, 0, -2, 1])
            ]
            for _ in range(6)
        ]
        bodies.append(
            "".join(
                _to_csv([row], rng.choice(["\n", "\r\n", "\r", "\n\n"]))
                for row in [header, *records]
            )
        )
    bodies += [bodies[-1], bodies[-1].rstrip("\r\n")]
    return [
        {"upload_id": i - 3, "received_at": START, "body": body}
        for i, body in enumerate(bodies)
    ]


def _make_prediction_log(rng):
    probabilities = [
        [0.2, 0.3, 0.5],
        [1.0, 0.0, 0.0],
        [0.7, 0.1, 0.2],
        [0.3333] * 3,
        [1.5, -0.5, None],
        [0.6],
        [],
        None,
    ]
    rows = [
        {
            "row_id": row_id,
            "model_id": model_id,
            "split_name": rng.choice(splits),
            "label_index": rng.choice([0, 0, 1, 1, 2, 3, -1, None]),
            "predicted_index": rng.choice([0, 0, 0, 1, 1, 2, 5, -1, None]),
            "probability": rng.choice(probabilities),
        }
        | _random_timestamps(rng, "scored_at")
        for model_id, splits in {
            1: ["train", "test", "Test"],
            2: ["train", "test"],
            3: ["train"],
            99: ["test"],
        }.items()
        for row_id in rng.sample(range(250, 400), 120)
    ]
    return _with_duplicates(rng, rows)


def _make_tree_nodes(rng, model_id, tree_no, depth, node_no=1):
    splits = [
        {
            "feature": "text",
            "bucket_no": rng.choice([451, 372]),
            "threshold": rng.choice([0.0, 0.5, 1.0]),
        },
        {
            "feature": "description",
            "bucket_no": rng.choice([461, None]),
            "threshold": 0.5,
        },
        {
            "feature": "user_timezone",
            "left_zones": rng.choice([["London", "😀"], ["Empty"], []]),
        },
        {"feature": "tweet_count", "threshold": rng.choice([5.0, 0.0, None])},
        {"feature": "account_created_epoch", "threshold": 0.0},
    ]
    is_leaf = depth == 0 or (node_no > 3 and rng.random() < 0.2)
    node = {"model_id": model_id, "tree_no": tree_no, "node_no": node_no}
    node |= dict.fromkeys(("feature", "bucket_no", "threshold", "left_zones")) | (
        {} if is_leaf else rng.choice(splits)
    )
    yield node | {"class_counts": rng.sample([0, 1, 1, 2, 2, 3], 3)}
    for child_offset in () if is_leaf else (0, 1):
        yield from _make_tree_nodes(
            rng, model_id, tree_no, depth - 1, 2 * node_no + child_offset
        )


def make_tables():
    rng = random.Random(5)
    model_kinds = {
        1: "tree",
        2: "forest",
        3: "tree",
        4: "tree",
        5: "forest",
        6: "forest",
    }
    tree_specs = [
        (3, 1, 5),
        (4, 1, 0),
        (5, 2, 3),
        (5, 5, 4),
        (5, 9, 2),
        (6, 1, 1),
        (99, 1, 2),
    ]
    rows_by_table = {
        "raw_profiles": _make_raw_profiles(rng),
        "profile_feed": _make_profile_feed(rng),
        "export_lines": _make_export_lines(rng),
        "upload_files": _make_upload_files(rng),
        "prediction_log": _make_prediction_log(rng),
        "model_catalog": [
            {
                "model_id": model_id,
                "model_name": f"m{model_id}",
                "model_kind": kind,
                "class_names": rng.sample(CLASSES, 3),
            }
            for model_id, kind in model_kinds.items()
        ],
        "model_nodes": [
            node for spec in tree_specs for node in _make_tree_nodes(rng, *spec)
        ],
        "stop_words": [{"word": word} for word in ("the", "DON'T", "${x}", "\\o/")],
        "documents": [
            {
                "doc_id": doc_id,
                "text": _random_text(rng),
                "lang": rng.choice(["en", "en", "EN", "l'a", "", None]),
            }
            for doc_id in range(80)
        ],
    }
    int32_cols = {"label_index", "predicted_index", "tree_no", "bucket_no"}
    tables = {name: pa.Table.from_pylist(rows) for name, rows in rows_by_table.items()}
    return {
        name: table.cast(
            pa.schema(
                f.with_type(pa.int32()) if f.name in int32_cols else f
                for f in table.schema
            )
        )
        for name, table in tables.items()
    }


def write_tables(output_dir, tables):
    for name, table in tables.items():
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)
