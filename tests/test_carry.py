import random

import pytest

from mendwood.local import create_local_dataframe
from mendwood.operators.carry import Fold, exclusive_prefix_scan, add_row_numbers
from tests.helpers import sorted_rows

CONCATENATION = Fold("'>'", lambda left, right: f"concat({left}, {right})")


@pytest.mark.parametrize("fan_out", [4, 20, 1024])
def test_prefix_scan_preserves_order_regardless_of_fan_out(spark, fan_out):
    rng = random.Random(fan_out)
    rows = [
        (key, position, rng.choice("abcdef"))
        for key in "xy"
        for position in rng.sample(range(-70, 70), 50)
    ]
    result_df = exclusive_prefix_scan(
        create_local_dataframe(
            spark, rows, "key string, position bigint, value string"
        ),
        ["key"],
        140,
        CONCATENATION,
        fan_out,
    )
    expected = [
        (
            key,
            position,
            value,
            ">" + "".join(v for k, p, v in sorted(rows) if k == key and p < position),
        )
        for key, position, value in sorted(rows)
    ]
    assert sorted_rows(result_df) == expected


def test_rows_are_numbered_across_chunks(spark):
    rows = [
        ("a", 0, 70, "w"),
        ("a", 0, 71, "x"),
        ("a", 9000, 3, "y"),
        ("a", 5_000_000, 0, "z"),
        ("b", 9000, 72, "v"),
    ]
    chunked_df = create_local_dataframe(
        spark, rows, "key string, _chunk bigint, _serial bigint, value string"
    )
    numbered_df = add_row_numbers(chunked_df, ["key"], "number", first=1)
    assert sorted_rows(numbered_df) == [
        ("a", "w", 1),
        ("a", "x", 2),
        ("a", "y", 3),
        ("a", "z", 4),
        ("b", "v", 1),
    ]
