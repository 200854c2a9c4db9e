"""Tests for the CLI and for job output, checkpoint and scratch directories."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from mendwood import cli, workspace
from mendwood.plans.catalog import jobs
from tests.helpers import assert_same_table, expected_result


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in jobs())


def test_job_runs_from_the_command_line(spark, awkward_dir, tmp_path):
    cli.main(
        [
            "rejected_profiles",
            awkward_dir,
            "--output-dir",
            f"{tmp_path}/output",
            "--save",
            f"{tmp_path}/result",
        ]
    )
    assert_same_table(
        spark.read.parquet(f"{tmp_path}/result"),
        expected_result(awkward_dir, "rejected_profiles"),
    )
    assert (tmp_path / "output" / "rejected" / "_SUCCESS").exists()


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    workspace.checkpoint(spark.range(3))
    assert set(checkpoint_dir.glob("*/rdd-*")) > existing_checkpoints
    assert Path(workspace.new_scratch_path(spark, "trial")).parent == checkpoint_dir


def session_without_shared_folder(master):
    session = Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = master
    return session


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_checkpoint_dir(master):
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        workspace.shared_folder(session_without_shared_folder(master))


def test_local_session_falls_back_to_temp_dir():
    assert Path(
        workspace.shared_folder(session_without_shared_folder("local[2]"))
    ).is_dir()
