"""Test record repair against a sequential reference implementation."""

import itertools
import random

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from mendwood.local import create_local_dataframe
from mendwood.operators.fragments import find_fragments, compute_line_stats
from mendwood.operators.repair import (
    RepairRules,
    audit_files,
    count_fields,
    find_dropped_lines,
    repair_records,
)
from mendwood.plans.exports import Export
from mendwood.profiles import EXPORT_FIELDS
from tests.helpers import assert_same_table, expected_result, explain_plan, sorted_rows

SCHEMA = "file_id bigint, line_no bigint, line string"


def width(text):
    return 1 + sum(part.count(",") for part in text.split('"')[::-2])


def brute_force_outcomes(numbered_lines, min_fields):
    """Split a file into (lines, outcome) groups by trying every possible end position for each group."""
    remaining = numbered_lines
    while remaining:
        texts = [line for _, line in remaining]
        candidates = (
            (
                (size - 1, "displaced")
                if size > 1 and width(texts[size - 1]) >= min_fields
                else (size, "record")
            )
            for size in range(1, len(texts) + 1)
            if width("".join(texts[:size])) >= min_fields
        )
        size, outcome = next(candidates, (len(texts), "end_of_file"))
        yield remaining[:size], outcome
        remaining = remaining[size:]


def assert_matches_reference(spark, lines_by_file, rules):
    expected_records = []
    expected_dropped = []
    expected_audits = []
    for file_id, numbered_lines in lines_by_file.items():
        groups = list(brute_force_outcomes(numbered_lines, rules.min_fields))
        records = [
            (g[0][0], len(g), "<br>".join(line for _, line in g))
            for g, outcome in groups
            if outcome == "record"
        ]
        dropped = [
            (*line, g[0][0], outcome)
            for g, outcome in groups
            if outcome != "record"
            for line in g
        ]
        expected_records += [(file_id, *record) for record in records]
        expected_dropped += [(file_id, *line) for line in dropped]
        multiline_sizes = [n for _, n, _ in records if n > 1]
        n_wide = sum(width(text) > rules.min_fields for _, _, text in records)
        runs = itertools.groupby(
            width(line) < rules.min_fields for _, line in numbered_lines
        )
        max_short_run = max(
            (len(list(run)) for is_short, run in runs if is_short), default=0
        )
        counts = (
            len(numbered_lines),
            len(records) - len(multiline_sizes),
            len(multiline_sizes),
            sum(multiline_sizes),
            len(dropped),
            n_wide,
            max_short_run,
        )
        expected_audits.append((file_id, *counts))

    rows = [
        (file_id, *line)
        for file_id, numbered_lines in lines_by_file.items()
        for line in numbered_lines
    ]
    lines_df = create_local_dataframe(
        spark, random.Random(0).sample(rows, len(rows)), SCHEMA
    )
    assert sorted_rows(repair_records(lines_df, rules)) == sorted(expected_records)
    assert sorted_rows(find_dropped_lines(lines_df, rules)) == sorted(expected_dropped)
    assert sorted_rows(audit_files(lines_df, rules)) == sorted(expected_audits)


CASES = {
    "complete": (["a,b,c"], ["a,b,c"]),
    "quoted comma": (['a,"b,x",c'], ['a,"b,x",c']),
    "trailing empty fields": (["a,,"], ["a,,"]),
    "too wide": (["a,b,c,d"], ["a,b,c,d"]),
    "break inside quotes": (['a,"b', 'x",c'], ['a,"b<br>x",c']),
    "blank line inside quotes": (['a,"b', "", 'x",c'], ['a,"b<br><br>x",c']),
    "fragment before a complete line": (["a,b", "d,e,f"], ["d,e,f"]),
    "unrelated short rows": (["a,b", "c,d"], ["a,b<br>c,d"]),
    "fragment at the end": (["a,b,c", "tail"], ["a,b,c"]),
    "break in the first field": (['"a', 'x",b,c'], ['x",b,c']),
    "commas inside an open quote": (['a,"b,c,d'], ['a,"b,c,d']),
}


@pytest.mark.parametrize("block_lines", [1, 4096])
def test_repairs_example_cases(spark, block_lines):
    rows = [
        (name, line_no, line)
        for name, (lines, _) in CASES.items()
        for line_no, line in enumerate(lines)
    ]
    lines_df = create_local_dataframe(
        spark, rows, "name string, line_no bigint, line string"
    )
    repaired_df = repair_records(
        lines_df, RepairRules(file="name", min_fields=3, block_lines=block_lines)
    )
    expected = sorted(
        (name, record) for name, (_, records) in CASES.items() for record in records
    )
    assert sorted_rows(repaired_df.select("name", "record")) == expected


def test_field_counts(spark):
    expected = {
        "": 1,
        ",": 2,
        'a,"b,c,d': 3,
        'a,b",c': 2,
        '"a,b","c""d,",e': 3,
        'a,\\"b,c': 2,
    }
    counts_df = count_fields(
        create_local_dataframe(spark, zip(expected), "line string"), min_fields=3
    )
    assert sorted_rows(counts_df) == sorted(
        (line, n, n >= 3) for line, n in expected.items()
    )


@pytest.mark.parametrize(
    ("min_fields", "block_lines", "gaps"),
    [
        (1, 2, [1]),
        (3, 4096, [1]),
        (4, 3, [1]),
        (7, 2, [1, 1, 5]),
        (12, 5, [1, 1, 1, 3000]),
        (9, 1, [1, 700, 10**6]),
    ],
)
def test_random_files_match_reference_across_block_sizes(
    spark, min_fields, block_lines, gaps
):
    rng = random.Random(min_fields)
    lines_by_file = {}
    for file_id in range(150):
        line_numbers = itertools.accumulate(
            rng.choices(gaps, k=rng.randrange(40)), initial=rng.randrange(-9, 9)
        )
        lines_by_file[file_id] = [
            (line_no, "".join(rng.choices(',,,"x', k=rng.choice([0, 1, 2, 4, 14]))))
            for line_no in line_numbers
        ]
    assert_matches_reference(
        spark,
        lines_by_file,
        RepairRules(min_fields=min_fields, block_lines=block_lines),
    )


@settings(
    max_examples=4,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(
    files=st.lists(
        st.lists(st.text(',"a', max_size=8), min_size=1, max_size=20),
        min_size=10,
        max_size=20,
    ),
    min_fields=st.integers(2, 6),
    block_lines=st.integers(1, 6),
)
def test_arbitrary_files_match_reference(spark, files, min_fields, block_lines):
    lines_by_file = {
        file_id: list(enumerate(lines, start=1)) for file_id, lines in enumerate(files)
    }
    assert_matches_reference(
        spark,
        lines_by_file,
        RepairRules(min_fields=min_fields, block_lines=block_lines),
    )


@pytest.mark.parametrize("block_lines", [1, 4, 4096])
def test_line_numbers_support_full_int64_range(spark, block_lines):
    numbered_lines = list(
        zip([-(2**63), -1, 0, 1, 2**62, 2**63 - 1], ["a,", "b", "", ",c", "d,", "e"])
    )
    assert_matches_reference(
        spark, {1: numbered_lines}, RepairRules(min_fields=3, block_lines=block_lines)
    )


@pytest.mark.parametrize(
    ("line_no", "most_blocks"),
    [("id * 317", 11), ("IF(id < 900, id, id * 100000)", 110)],
)
def test_block_size_and_count_are_bounded_for_sparse_line_numbers(
    spark, line_no, most_blocks
):
    sparse_df = spark.range(1000).selectExpr(
        "1 AS file_id", f"{line_no} AS line_no", "'' AS line"
    )
    dense_df = spark.range(1000).selectExpr(
        "2 AS file_id", "id AS line_no", "'' AS line"
    )
    blocks = find_fragments(
        compute_line_stats(sparse_df.union(dense_df), "file_id", False),
        min_fields=3,
        block_lines=100,
    )
    sizes = [
        size
        for (size,) in blocks.rows.filter("file = 1")
        .selectExpr("size(lines)")
        .collect()
    ]
    assert sum(sizes) == 1000 and max(sizes) <= 200 and len(sizes) <= most_blocks


def test_repairs_long_file_with_no_complete_lines(spark):
    """Every record boundary depends on the first line of the file."""
    lines_df = spark.range(1, 60_002).selectExpr(
        "1L AS file_id", "id AS line_no", "repeat('x,', 9) AS line"
    )
    counts_df = (
        repair_records(lines_df)
        .selectExpr("line_no % 3 AS phase", "n_lines")
        .groupBy("phase", "n_lines")
        .count()
    )
    assert sorted_rows(counts_df) == [(1, 3, 20_000)]
    assert sorted_rows(audit_files(lines_df)) == [
        (1, 60_001, 0, 20_000, 60_000, 1, 20_000, 60_001)
    ]


def test_long_fragment_is_dropped_entirely(spark):
    line_expr = "IF(id = 50000, repeat(',', 25), '') AS line"
    lines_df = spark.range(1, 70_001).selectExpr(
        "1L AS file_id", "id AS line_no", line_expr
    )
    dropped_counts_df = (
        find_dropped_lines(lines_df).groupBy("fragment_line_no", "reason").count()
    )
    assert sorted_rows(dropped_counts_df) == [
        (1, "displaced", 49_999),
        (50_001, "end_of_file", 20_000),
    ]


def test_export_load_scans_input_once(spark, awkward_dir, tmp_path):
    lines_df = spark.read.parquet(f"{awkward_dir}/export_lines.parquet")
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    Export(lines_df.mapInArrow(count_rows, lines_df.schema), EXPORT_FIELDS).load(
        str(tmp_path)
    ).collect()
    assert rows_read.value == lines_df.count()


def test_repair_is_idempotent(spark, sample_dir):
    first_pass_df = repair_records(
        spark.read.parquet(f"{sample_dir}/export_lines.parquet")
    ).drop("n_lines")
    second_pass_df = repair_records(
        first_pass_df.withColumnRenamed("record", "line")
    ).drop("n_lines")
    assert sorted_rows(second_pass_df) == sorted_rows(first_pass_df)


def test_repair_plan_avoids_single_partition_and_passes_no_text_to_udfs(
    spark, awkward_dir
):
    lines_df = spark.read.parquet(f"{awkward_dir}/export_lines.parquet")
    plan = explain_plan(repair_records(lines_df, RepairRules(block_lines=16)), "simple")
    assert "Window" not in plan and "SinglePartition" not in plan
    python_nodes = [node for node in plan.splitlines() if "Python" in node]
    assert python_nodes and all(
        "ArrowEvalPython" in node and ".text" not in node for node in python_nodes
    )


def test_sample_export_matches_expected_results_with_small_blocks(spark, sample_dir):
    lines_df = spark.read.parquet(f"{sample_dir}/export_lines.parquet")
    rules = RepairRules(block_lines=7)
    assert_same_table(
        repair_records(lines_df, rules),
        expected_result(sample_dir, "repair_export_files"),
    )
    assert_same_table(
        find_dropped_lines(lines_df, rules),
        expected_result(sample_dir, "repair_lost_lines"),
    )
    assert_same_table(
        audit_files(lines_df, rules), expected_result(sample_dir, "repair_audit")
    )


@pytest.mark.parametrize("joiner", [",", '"', "\n"])
def test_rejects_joiner_with_csv_special_characters(joiner):
    with pytest.raises(ValueError, match="joiner"):
        RepairRules(joiner=joiner)
