from pathlib import Path

import pytest

from mendwood.workspace import (
    scratch_tables,
    shared_folder,
    materialize,
    materialize_and_clean_up,
)


def list_scratch_tables(spark, prefix):
    return list(Path(shared_folder(spark)).glob(f"{prefix}-*"))


def test_result_is_readable_after_intermediate_table_cleanup(spark):
    source_df = materialize(spark.range(10), "earlier")

    def filter_even_ids():
        return materialize(source_df, "inner-step").filter("id % 2 = 0")

    result_df = materialize_and_clean_up(
        spark,
        lambda: materialize_and_clean_up(spark, filter_even_ids, "outer-step").filter(
            "id > 2"
        ),
        "outcome",
    )
    assert not list_scratch_tables(spark, "inner-step") and not list_scratch_tables(
        spark, "outer-step"
    )
    assert (
        sorted(row.id for row in result_df.collect()) == [4, 6, 8]
        and source_df.count() == 10
    )


def test_failure_cleans_up_scratch_tables_without_affecting_later_tables(spark):
    with pytest.raises(ZeroDivisionError), scratch_tables(spark):
        divmod(1, materialize(spark.range(0), "abandoned").count())
    materialize(spark.range(1), "afterwards")
    assert not list_scratch_tables(spark, "abandoned") and list_scratch_tables(
        spark, "afterwards"
    )
