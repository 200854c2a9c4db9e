"""Test text and CSV file handling, using the Python standard library as a reference."""

import csv
import gzip
import io
import random

import pytest

from mendwood.local import create_local_dataframe
from mendwood.operators import csv_files, records
from mendwood.plans import exports, uploads
from mendwood.profiles import EXPORT_FIELDS, PROFILES
from mendwood.sources import csv_reader, text_files
from tests.helpers import expected_result, explain_plan, sorted_rows


def python_lines(body):
    return [line.removesuffix("\n") for line in io.StringIO(body, newline=None)]


def read_written_files(output_dir):
    """Read the output of `write_records`, concatenating each input file's part files in order."""
    return {
        partition_dir.name.partition("=")[2]: b"".join(
            part.read_bytes() for part in sorted(partition_dir.glob("part-*"))
        ).decode()
        for partition_dir in output_dir.glob("*=*")
    }


@pytest.mark.parametrize("chunk_bytes", [97, 10**6])
def test_scan_lines_is_independent_of_input_splits(spark, tmp_path, chunk_bytes):
    rng = random.Random(1)
    alphabet = ["\n", "\r", "\r\n", "é", "日本", "a,b", "\u2028", "\x0c", " "]
    bodies = {
        f"file {n}+%.txt": "".join(rng.choices(alphabet, k=n))
        for n in (0, 1, 2, 30, 400, 900)
    } | {"lf": "\n"}
    input_dir = tmp_path / "some files"
    input_dir.mkdir()
    for name, body in bodies.items():
        (input_dir / name).write_bytes(body.encode())
    bodies["packed.gz"] = "a\r\nb\n"
    (input_dir / "packed.gz").write_bytes(gzip.compress(b"a\r\nb\n"))

    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", chunk_bytes)
    expected = [
        (name, *line)
        for name, body in bodies.items()
        for line in enumerate(python_lines(body), start=1)
    ]
    assert sorted_rows(text_files.scan_lines(session, str(input_dir))) == sorted(
        expected
    )


def test_byte_order_mark_is_stripped_regardless_of_file_size(spark, tmp_path):
    (tmp_path / "small").write_bytes("\ufeffrow_id\n".encode())
    (tmp_path / "large").write_bytes(
        "\ufeffrow_id\n".encode() + (b"x" * 999 + b"\n") * 9500
    )
    first_lines_df = text_files.scan_lines(spark, str(tmp_path)).where("line_no = 1")
    assert sorted_rows(first_lines_df) == [
        ("large", 1, "row_id"),
        ("small", 1, "row_id"),
    ]


def write_upload_table(spark, data_dir, bodies):
    df = create_local_dataframe(
        spark, enumerate(bodies), "upload_id bigint, body string"
    )
    df.write.parquet(f"{data_dir}/upload_files.parquet")
    return str(data_dir)


def test_rerun_ignores_stale_uploads_and_preserves_text(spark, tmp_path):
    uploads.scan_lines(
        spark,
        write_upload_table(spark, tmp_path / "more", ["a"] * 5),
        f"{tmp_path}/output",
    )
    rerun_df = uploads.scan_lines(
        spark,
        write_upload_table(spark, tmp_path / "fewer", ["b", "\ufeffc"]),
        f"{tmp_path}/output",
    )
    assert sorted_rows(rerun_df) == [(0, 1, "b"), (1, 1, "\ufeffc")]


def test_backslash_scan_handles_wide_records_without_window(spark, tmp_path):
    data_dir = write_upload_table(
        spark,
        tmp_path,
        ["x,GENDER\n1,male" + "," * 21_000 + "\n2,brand", "gender\nfemale", None],
    )
    scanned_df = uploads.scan_csv_backslash_escape(spark, data_dir)
    assert sorted_rows(scanned_df.select("upload_id", "gender")) == [
        (0, "brand"),
        (0, "male"),
        (1, "female"),
    ]
    assert "Window" not in explain_plan(scanned_df)


def test_uploads_are_parsed_without_shuffle(spark, awkward_dir):
    assert "Exchange" not in explain_plan(uploads.scan_csv(spark, awkward_dir))


def test_whole_files_are_written_byte_for_byte(spark, tmp_path):
    bodies = {"a.csv": "x\r", "b.csv": "é\n\n", "c.csv": "", "d.csv": None}
    output_dir = tmp_path / "new folder"
    for _ in range(2):
        text_files.write_whole_files(
            create_local_dataframe(spark, bodies.items(), "file string, body string"),
            str(output_dir),
        )
    assert {f.name: f.read_bytes().decode() for f in output_dir.iterdir()} == {
        n: body or "" for n, body in bodies.items()
    }


def test_repaired_files_overwrite_existing_output(spark, sample_dir, tmp_path):
    # Simulate partial output from an interrupted run.
    stale_partition_dir = tmp_path / "repaired" / "file_id=1"
    stale_partition_dir.mkdir(parents=True)
    (stale_partition_dir / "part-00000.txt").write_text("half a rec")
    exports.repair_export_files(spark, sample_dir, str(tmp_path))

    expected = {}
    for record in (
        expected_result(sample_dir, "repair_export_files")
        .sort_by("line_no")
        .to_pylist()
    ):
        expected[str(record["file_id"])] = (
            expected.get(str(record["file_id"]), "") + record["record"] + "\n"
        )
    assert read_written_files(tmp_path / "repaired") == expected


def test_large_file_is_written_as_multiple_ordered_parts(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = session.range(3000).selectExpr(
        "7 AS file_id", "-id AS line_no", "string(-id) AS record"
    )
    text_files.write_records(df, str(tmp_path))
    assert len(list(tmp_path.glob("file_id=7/part-*"))) > 1
    assert read_written_files(tmp_path) == {
        "7": "".join(f"{n}\n" for n in range(-2999, 1))
    }


def test_export_loads_from_text_files(spark, sample_dir, tmp_path):
    for file_id, _, line in sorted_rows(
        spark.read.parquet(f"{sample_dir}/export_lines.parquet")
    ):
        with open(tmp_path / str(file_id), "a", newline="", encoding="utf-8") as file:
            file.write(line + "\r\n")
    from_files_df = exports.load_clean_export(spark, sample_dir, text_dir=str(tmp_path))
    assert sorted_rows(
        from_files_df.selectExpr("bigint(file_id)", "* EXCEPT (file_id, line_no)")
    ) == sorted_rows(exports.load_clean_export(spark, sample_dir).drop("line_no"))


def test_export_supports_custom_layout(spark, tmp_path):
    header = ",".join(["_id", "extra:1", *reversed(PROFILES.columns), "extra:1"])
    # A synthetic profile whose description spans two lines.
    record = '1,x,"two\nlines",,1/2/23 3:04,5/6/07 8:09,10,post,FFF,0,11,brand,y'
    export_dir = tmp_path / "exports"
    export_dir.mkdir()
    (export_dir / "a.csv").write_text(f"{header}\n{record}\n")

    cleaned_df = exports.load_clean_export(
        spark,
        str(tmp_path),
        text_dir=str(export_dir / "a.csv"),
        layout=header.split(","),
    )
    expected = [("a.csv", 2, "brand", 11.0, "two<br>lines")]
    assert (
        sorted_rows(
            cleaned_df.select(
                "file_id", "line_no", "gender", "fav_number", "description"
            )
        )
        == expected
    )


def test_repair_is_independent_of_file_headers(spark, tmp_path):
    headers = {
        "plain": EXPORT_FIELDS,
        "reordered": EXPORT_FIELDS[::-1],
        "wider": (*EXPORT_FIELDS, ""),
    }
    for name, header in headers.items():
        (tmp_path / name).write_text("\n".join([",".join(header), *["," * 25] * 100]))
    repaired_df = exports.repair_export_files(spark, ".", text_dir=str(tmp_path))
    assert sorted_rows(repaired_df.groupBy("file_id", "n_lines").count()) == [
        (name, 1, 101) for name in headers
    ]


def random_fields(rng, n_fields, alphabet):
    return ["".join(rng.choices(alphabet, k=rng.randrange(5))) for _ in range(n_fields)]


def as_csv(fields, quoting):
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerow(fields)
    return buffer.getvalue().removesuffix("\r\n")


def test_correctly_quoted_records_round_trip(spark):
    rng = random.Random(2)
    originals = [
        random_fields(rng, rng.choice([3, 3, 5]), '""",\\ a#\t\x00é')
        for _ in range(4000)
    ]
    originals.append(["x" * 200_000 + '"' * 50_000, "b", "c", *[""] * 30_000])
    rows = [
        (n, as_csv(fields, rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])))
        for n, fields in enumerate(originals)
    ]
    parsed_df = records.parse_records(
        create_local_dataframe(spark, rows, "n int, record string"),
        ["x", "y", "z"],
        ["x", "y", "z"],
    )
    expected = [
        (n, "wide" if len(f) > 3 else "ok", *(v or None for v in f[:3]))
        for n, f in enumerate(originals)
    ]
    assert sorted_rows(parsed_df.drop("record")) == expected


def test_parse_records_flags_malformed_quotes_and_skips_headers(spark):
    # Records with intentionally malformed quoting.
    malformed = ['x"y,1', '"x"y,1', '"x,1', ' "x",1', '"x\\"y",1', 'x,1,"z']
    df = create_local_dataframe(
        spark, zip([*malformed, "a,b", "a,other", '"a",b']), "record string"
    )
    parsed_df = records.parse_records(df, ["a", "b"], ["b"])
    assert sorted_rows(parsed_df) == sorted(
        [('"a",b', "ok", "b"), *((record, "bad_quotes", None) for record in malformed)]
    )
    assert sorted_rows(records.find_badly_quoted_records(df, ["a", "b"])) == sorted(
        zip(malformed)
    )


def test_backslash_escape_matches_default_spark_csv_reader(spark, tmp_path):
    lines = [
        '1,"say \\"hi\\", ok",z',
        '2,"say ""hi"", ok",z',
        '3,12" nail,z',
        '4,"open,z,',
        "5,,",
    ]
    (tmp_path / "records.csv").write_text("\n".join(lines))
    df = create_local_dataframe(spark, zip(lines), "record string")
    parsed_df = records.parse_records(
        df, ["a", "b", "c"], ["a", "b", "c"], records.BACKSLASH
    ).select("a", "b", "c")
    assert sorted_rows(parsed_df) == sorted_rows(
        spark.read.csv(str(tmp_path), schema="a string, b string, c string")
    )
    assert sorted_rows(parsed_df)[0] == ("1", 'say "hi", ok', "z")


def test_escape_impact_matches_diff_between_readers(spark, sample_dir, tmp_path):
    parsed_pdf = (
        expected_result(sample_dir, "parse_export_records")
        .to_pandas()
        .query("status != 'bad_quotes'")
    )
    valid_pdf = parsed_pdf.merge(
        expected_result(sample_dir, "repair_export_files").to_pandas(),
        on=["file_id", "line_no"],
    )
    (tmp_path / "records.csv").write_text("\n".join(valid_pdf.record), encoding="utf-8")
    backslash_rows = spark.read.csv(
        str(tmp_path), schema=", ".join(f"{name} string" for name in EXPORT_FIELDS)
    ).collect()

    diff_counts = {
        name: sum(
            row[name] != value for row, value in zip(backslash_rows, valid_pdf[name])
        )
        for name in PROFILES.columns
    }
    expected = [
        (name, len(valid_pdf), n, n / len(valid_pdf))
        for name, n in sorted(diff_counts.items())
    ]
    assert (
        diff_counts["text"] > 0
        and sorted_rows(exports.csv_escape_impact(spark, sample_dir)) == expected
    )


def test_bad_records_are_quarantined_with_raw_text(spark, awkward_dir, tmp_path):
    parsed_df = exports.parse_export_records(spark, awkward_dir, str(tmp_path))
    quarantined_df = spark.read.parquet(f"{tmp_path}/bad_records").where(
        "contains(record, '\"')"
    )
    bad_record_keys = sorted_rows(
        parsed_df.where("status = 'bad_quotes'").select("file_id", "line_no")
    )
    assert (
        bad_record_keys
        and sorted_rows(quarantined_df.select("file_id", "line_no")) == bad_record_keys
    )


def test_downstream_filters_do_not_reparse_records(spark, awkward_dir, tmp_path):
    raw_df = exports.read_export(spark, awkward_dir).load(str(tmp_path))
    assert (
        explain_plan(raw_df.where("gender = 'male' AND text IS NOT NULL")).count(
            "from_csv"
        )
        == 1
    )


def test_whole_files_round_trip(spark):
    rng = random.Random(3)
    files, expected = [], []
    for file_id in range(200):
        header = rng.sample(["a", "B", "c", "d"], 3)
        rows = [random_fields(rng, 3, '"",\n\\ x') for _ in range(rng.randrange(5))]
        line_endings = rng.choices(["\n", "\r", "\r\n", "\n\n"], k=len(rows) + 1)
        files.append(
            (
                file_id,
                "".join(
                    as_csv(row, csv.QUOTE_MINIMAL) + eol
                    for row, eol in zip([header, *rows], line_endings)
                ),
            )
        )
        expected += [
            (file_id, *(dict(zip(header, row)).get(name) or None for name in "aB"))
            for row in rows
        ]
    parsed_df = csv_files.read_by_header(
        create_local_dataframe(spark, files, "n int, body string"), ["n"], ["a", "b"]
    )
    assert sorted_rows(parsed_df) == sorted_rows(
        create_local_dataframe(spark, expected, parsed_df.schema)
    )


def test_unbalanced_quotes_do_not_consume_subsequent_records(spark):
    files_df = create_local_dataframe(
        spark, [(1, 'a,b\n12" nail,1\nplain,2\n"unclosed,3')], "n int, body string"
    )
    assert sorted_rows(csv_files.read_by_header(files_df, [], ["b"])) == [
        ("1",),
        ("2",),
        ("3",),
    ]


def test_infers_narrowest_types(spark):
    columns = {
        "int": ["-2147483648", "+0000000000000000000000007", ""],
        "bigint": ["1", "2147483648", "-9223372036854775808"],
        "double": ["009999", "123E45", "9223372036854775808"],
        "double_too": [" 1", "NaN", "2"],
        "boolean": ["TRUE", "false", ""],
        "string": ["true", "1", ""],
        "string_too": ["", "", ""],
    }
    body = "\n".join(",".join(row) for row in [columns, *zip(*columns.values())])
    inferred_df = csv_files.infer_types(
        create_local_dataframe(spark, [(body,)], "body string")
    )
    expected = {name: name.removesuffix("_too") for name in columns}
    assert (
        dict(sorted_rows(inferred_df.select("column_name", "inferred_type")))
        == expected
    )


def test_backslash_scan_matches_per_file_reads(spark, data_root, tmp_path):
    scanned_df = uploads.scan_csv_backslash_escape(
        spark, f"{data_root}/sf0.001", str(tmp_path)
    )
    expected = []
    for file in tmp_path.glob("uploads/*/*.csv"):
        file_df = spark.read.csv(str(file), header=True, multiLine=True)
        for row in file_df.collect():
            values = dict(zip(map(str.lower, file_df.columns), row))
            expected.append((int(file.stem), *map(values.get, PROFILES.columns)))
    assert expected and sorted_rows(scanned_df) == sorted_rows(
        create_local_dataframe(spark, expected, scanned_df.schema)
    )


def test_text_columns_skip_type_inference(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        'n,color,note\n1,009999,"two\nlines, ""quoted"""\n2,123E45,\n'
    )
    scanned_df = csv_reader.scan_csv(spark, str(tmp_path), text_columns=["color"])
    assert sorted_rows(scanned_df) == [
        (1, "009999", 'two\nlines, "quoted"'),
        (2, "123E45", None),
    ]
