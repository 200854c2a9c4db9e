"""Tasks that fail midway and are retried produce no missing or duplicate rows."""

from pyspark import TaskContext

from mendwood.operators.classifiers import ForestSettings
from mendwood.operators.cleaning import clean_table
from mendwood.operators.experiment import JobOptions, classify_table
from mendwood.operators.repair import RepairRules, repair_records
from mendwood.plans.exports import EXPORTED_PROFILES, Export
from mendwood.profiles import EXPORT_FIELDS, PROFILES
from mendwood.sources import text_files
from mendwood.sources.tables import read_table
from tests.helpers import assert_same_table, expected_result, sorted_rows


def with_task_failures(df):
    """Return the same rows, but make each task's first attempt fail after emitting half a batch."""

    def fail_first_attempt(batches):
        for batch in batches:
            if TaskContext.get().attemptNumber() == 0:
                yield batch.slice(0, len(batch) // 2)
                raise RuntimeError("This failure is part of the test.")
            yield batch

    return df.mapInArrow(fail_first_attempt, df.schema)


def test_record_repair_is_retry_safe(spark, awkward_dir):
    lines_df = with_task_failures(read_table(spark, awkward_dir, "export_lines"))
    assert_same_table(
        repair_records(lines_df, RepairRules(block_lines=64)),
        expected_result(awkward_dir, "repair_export_files"),
    )


def test_loading_via_repaired_files_is_retry_safe(spark, awkward_dir, tmp_path):
    raw_df = Export(
        with_task_failures(read_table(spark, awkward_dir, "export_lines")),
        EXPORT_FIELDS,
    ).load(str(tmp_path))
    assert_same_table(
        clean_table(raw_df, EXPORTED_PROFILES),
        expected_result(awkward_dir, "load_clean_export"),
    )


def test_write_whole_files_is_retry_safe(spark, tmp_path):
    files_df = spark.range(40).selectExpr(
        "string(id) AS file", "string(id * id) AS body"
    )
    text_files.write_whole_files(with_task_failures(files_df), str(tmp_path))
    assert sorted_rows(
        text_files.read_whole_files(spark, str(tmp_path))
    ) == sorted_rows(files_df)


def test_random_split_and_training_are_retry_safe(spark, awkward_dir):
    raw_df = read_table(spark, awkward_dir, "raw_profiles")
    options = JobOptions(split_by=(), models=(ForestSettings(min_rows=5, max_depth=3),))
    baseline_df, retried_df = (
        classify_table(df, PROFILES, options).report()
        for df in (raw_df, with_task_failures(raw_df))
    )
    assert sorted_rows(retried_df) == sorted_rows(baseline_df)
