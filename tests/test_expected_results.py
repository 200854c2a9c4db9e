"""Check job output against expected results."""

from importlib.resources import files

import pytest

from mendwood.plans import sql
from mendwood.plans.catalog import jobs

JOBS_WITH_EXPECTED_SQL = [
    name for name in jobs() if files(sql).joinpath(f"{name}.sql").is_file()
]

# These jobs emit rows per bucket, column, setting or saved node, so they return rows even for empty input.
EMPTY_INPUT_ROW_COUNTS = {
    "column_defect_report": 10,
    "csv_escape_impact": 10,
    "idf_weights": 2000,
    "feed_bucket_drift": 2000,
    "stream_idf_refresh": 2000,
    "forest_feature_importance": 2014,
    "tune_forest": 4,
    "feature_group_ablation": 7,
    "learning_curve": 4,
    "prune_saved_trees": 2,
}


@pytest.mark.parametrize("name", jobs())
def test_job_runs_on_empty_tables(spark, empty_dir, name):
    n_nodes = (
        spark.read.parquet(f"{empty_dir}/model_nodes.parquet").count()
        if name == "saved_node_traffic"
        else 0
    )
    assert len(jobs()[name](spark, empty_dir).collect()) == EMPTY_INPUT_ROW_COUNTS.get(
        name, n_nodes
    )
