"""Tests for streaming jobs under restarts, interruptions and late-arriving duplicates."""

import shutil

import pyarrow.parquet as pq
import pytest

from mendwood.local import create_local_dataframe
from mendwood.plans import streams
from mendwood.profiles import PROFILES
from mendwood.sources.batch_tables import KeyedTable
from mendwood.streaming import feed
from mendwood.streaming.replay import BATCH_SETTING, replay_table
from mendwood.streaming.sinks import STATE_DEFAULTS, start
from tests.helpers import sorted_rows

SOURCES = {
    "stream_repair_uploads": "upload_files",
    "stream_clean_feed": "profile_feed",
    "stream_score_feed": "profile_feed",
    "upsert_account_classes": "profile_feed",
    "stream_idf_refresh": "profile_feed",
    "stream_hourly_input_health": "profile_feed",
    "stream_confusion_counts": "prediction_log",
    "stream_rolling_metrics": "prediction_log",
}


def delete_last_commit(output_dir):
    """Delete each stream's latest commit log entry to simulate a crash between writing and committing a batch."""
    for commits_dir in output_dir.glob("**/progress/commits"):
        last_batch_id = max(
            int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
        )
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def test_rerun_without_new_rows_is_idempotent(spark, awkward_dir, tmp_path):
    first_run, second_run = (
        sorted_rows(streams.stream_confusion_counts(spark, awkward_dir, str(tmp_path)))
        for _ in range(2)
    )
    assert first_run == second_run
    assert len(list(tmp_path.glob("table/batch-*"))) == 3
    assert len(list(tmp_path.glob("progress/state/0/[0-9]*"))) == int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )


def replay_feed(spark, data_dir, output_dir):
    schema = streams.STREAM_SCHEMAS["profile_feed"]
    return replay_table(
        spark,
        f"{data_dir}/profile_feed.parquet",
        schema,
        "received_at",
        str(output_dir),
    )


def test_replay_emits_ordered_micro_batches_and_restores_config(
    spark, sample_dir, tmp_path
):
    stream_df, destination = replay_feed(spark, sample_dir, tmp_path)
    batches = []
    writer = stream_df.writeStream.foreachBatch(
        lambda batch_df, _: batches.append(sorted_rows(batch_df.select("received_at")))
    )
    start(spark, writer, destination).awaitTermination()

    source_df = spark.read.parquet(f"{sample_dir}/profile_feed.parquet")
    assert len(batches) == 3 and sum(batches, []) == sorted_rows(
        source_df.select("received_at")
    )
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
    assert all(spark.conf.get(key, None) is None for key in STATE_DEFAULTS)


def test_directory_replay_keeps_arrival_order_limits_batch_size_and_skips_processed_files(
    spark, sample_dir, tmp_path
):
    source_table = pq.read_table(f"{sample_dir}/profile_feed.parquet")
    feed_dir = tmp_path / "profile_feed.parquet"
    feed_dir.mkdir()
    session, batches = spark.newSession(), []
    session.conf.set(BATCH_SETTING, 20_000)

    def write_and_replay(*shard_ids):
        batches.clear()
        for shard_id in shard_ids:
            pq.write_table(
                source_table.take(list(range(shard_id, len(source_table), 3))),
                feed_dir / f"{shard_id}.parquet",
            )
        stream_df, destination = replay_feed(session, tmp_path, tmp_path / "job")
        writer = stream_df.writeStream.foreachBatch(
            lambda batch_df, _: batches.append(
                sorted_rows(batch_df.select("received_at"))
            )
        )
        start(session, writer, destination).awaitTermination()
        return sum(batches, [])

    first_run = write_and_replay(0, 1)
    assert (
        first_run == sorted(first_run)
        and len(batches)
        >= sum(file.stat().st_size for file in feed_dir.iterdir()) / 20_000
        > 3
    )
    assert len(first_run) + len(write_and_replay(2)) == len(source_table)


def test_keyed_table_upserts_latest_records_and_ignores_uncommitted_batches(
    spark, tmp_path
):
    def make_batch(*rows):
        return create_local_dataframe(spark, rows, "key string, at int, value string")

    table = KeyedTable(
        spark, str(tmp_path), make_batch().schema, ["key"], ["at"], snapshot_interval=2
    )
    assert sorted_rows(table.read()) == []
    table.merge(make_batch(("a", 5, "new"), ("a", 1, "old"), ("b", None, "undated")), 0)
    table.merge(make_batch(("a", 4, "late"), ("b", -9, "dated")), 1)
    expected_after_two_batches = [("a", 5, "new"), ("b", -9, "dated")]
    assert sorted_rows(table.read()) == expected_after_two_batches

    table.merge(make_batch(("a", 5, "corrected"), ("c", 0, "inserted")), 2)
    (tmp_path / "batch-2" / "_SUCCESS").unlink()
    assert sorted_rows(table.read()) == expected_after_two_batches

    for _ in range(2):
        table.merge(make_batch(("a", 5, "corrected"), ("c", 0, "inserted")), 2)
    assert sorted_rows(table.read()) == [
        ("a", 5, "corrected"),
        ("b", -9, "dated"),
        ("c", 0, "inserted"),
    ]
    assert all("/batch-2/" in path for path in table.read().inputFiles())


def test_keyed_table_deletes_superseded_batches_from_current_run_only(spark, tmp_path):
    schema = create_local_dataframe(spark, [], "key int").schema
    for run_batch_ids in (range(2), range(1, 7)):
        table = KeyedTable(spark, str(tmp_path), schema, ["key"], snapshot_interval=2)
        for batch_id in run_batch_ids:
            table.merge(create_local_dataframe(spark, [(batch_id,)], schema), batch_id)
    assert sorted(batch_dir.name for batch_dir in tmp_path.iterdir()) == [
        f"batch-{n}" for n in (0, 1, 4, 5, 6)
    ]
    assert sorted_rows(table.read()) == [(key,) for key in range(7)]
