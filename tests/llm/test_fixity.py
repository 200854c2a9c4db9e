import gzip
import hashlib
from itertools import accumulate

from pyspark.sql import functions as F

from mendwood.llm.fixity import MerkleForest
from mendwood.llm.warc import hash_records, hash_warc_files
from mendwood.local import create_local_dataframe
from tests.helpers import sorted_rows
from tests.llm.corpus import make_prose

REPLICAS = ("a", "b", "c")
SCHEMA = "replica string, file string, offset long, record binary"


def record(record_id):
    body = make_prose(record_id, 30).encode() + bytes(range(256))
    fields = [
        "WARC-Type: resource",
        f"WARC-Target-URI: http://example.org/{record_id}",
        f"Content-Length: {len(body)}",
    ]
    header = "\r\n".join(["WARC/1.1", *fields])
    return header.encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


# The archive and all corruption injected below are synthetic.
RECORDS = [record(record_id) for record_id in range(200)]
OFFSETS = [0, *accumulate(map(len, RECORDS))]
ARCHIVE = b"".join(RECORDS)


def write_replicas(base_dir, files_by_replica):
    for replica, files in files_by_replica.items():
        for name, content in files.items():
            (base_dir / replica / name).parent.mkdir(parents=True, exist_ok=True)
            (base_dir / replica / name).write_bytes(content)
    return {replica: str(base_dir / replica) for replica in files_by_replica}


def test_hashes_each_record_across_file_splits(spark, tmp_path):
    files = {
        "2024/x.warc": ARCHIVE,
        "y.warc.gz": b"".join(map(gzip.compress, RECORDS)),
        "z.warc": b"junk" + RECORDS[0],
    }
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "9000")
    actual = sorted_rows(
        hash_warc_files(
            session, write_replicas(tmp_path / "with space", {"a": files})
        ).drop("replica")
    )
    expected = [
        (
            OFFSETS[n],
            len(content),
            hashlib.sha256(content).digest(),
            f"http://example.org/{n}",
        )
        for n, content in enumerate(RECORDS)
    ]
    assert actual[:400] == [
        (name, *row) for name in ("2024/x.warc", "y.warc.gz") for row in expected
    ]
    assert [row[1:3] for row in actual[400:]] == [(0, 4), (4, len(RECORDS[0]))]


def test_audit_locates_corruption_and_prunes_matching_subtrees(spark, tmp_path):
    corrupted_archive = bytearray(ARCHIVE)
    corrupted_archive[OFFSETS[78] - 50] ^= 1
    files_by_replica = {
        "a": {"x.warc": ARCHIVE, "y.warc": ARCHIVE, "z.warc": RECORDS[0]},
        "b": {
            "x.warc": bytes(corrupted_archive),
            "y.warc": ARCHIVE,
            "z.warc": RECORDS[0],
        },
        "c": {"x.warc": ARCHIVE[: OFFSETS[199]], "y.warc": ARCHIVE},
    }
    forest = MerkleForest.build(
        hash_warc_files(spark, write_replicas(tmp_path, files_by_replica)),
        (2048, 16384),
    )
    report_df = forest.audit(REPLICAS).cache()
    assert sorted_rows(report_df.filter("status != 'intact'").drop("root")) == [
        (
            "x.warc",
            "b",
            "altered",
            OFFSETS[77],
            len(RECORDS[77]),
            "http://example.org/77",
        ),
        (
            "x.warc",
            "c",
            "missing",
            OFFSETS[199],
            len(RECORDS[199]),
            "http://example.org/199",
        ),
        ("z.warc", "c", "missing", 0, len(RECORDS[0]), "http://example.org/0"),
    ]
    assert sorted_rows(
        report_df.groupBy("file").agg(F.count("*"), F.count_distinct("root"))
    ) == [
        ("x.warc", 3, 3),
        ("y.warc", 3, 1),
        ("z.warc", 3, 1),
    ]
    assert forest.suspect_leaves(REPLICAS).count() <= 26


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    large_record = ARCHIVE * 50
    rows = [
        (replica, "f", offset, content)
        for replica in REPLICAS
        for offset, content in ((0, b"same"), (50, b"one"))
    ]
    rows += [
        rows[0],
        (None, "f", 0, b"x"),
        ("a", None, 0, b"x"),
        ("a", "f", None, b"x"),
        ("other", "f", 0, b"x"),
    ]
    rows += [("a", "f", 10, None), ("b", "f", 10, b""), ("c", "f", 10, b"")]
    rows += [("a", "f", 20, b"extra"), ("c", "f", 50, b"two")]
    rows += [
        ("a", "f", 30, b"1"),
        ("b", "f", 30, b"2"),
        ("a", "f", 2**40, large_record),
        ("b", "f", 2**40, large_record[:-1] + b"?"),
    ]
    rows += [("c", "f", 2**40, large_record)]
    records_df = create_local_dataframe(spark, rows, SCHEMA).withColumns(
        {name: F.lit(1) for name in ("digest", "start", "length")}
    )
    findings_df = MerkleForest.build(hash_records(records_df), (1 << 16,)).findings(
        REPLICAS
    )
    assert sorted_rows(findings_df.select("offset", "replica", "status")) == [
        (20, "a", "unexpected"),
        *((30, replica, "disputed") for replica in REPLICAS),
        (50, "c", "altered"),
        (2**40, "b", "altered"),
    ]


def test_audit_of_empty_table_returns_no_rows(spark):
    assert (
        MerkleForest.build(hash_records(create_local_dataframe(spark, [], SCHEMA)))
        .audit(REPLICAS)
        .collect()
        == []
    )
