"""Test scratch storage for intermediate results."""

from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest

from dialmart.scratch import Workspace, materialise, get_scratch_dir


def mock_session(master, conf):
    return Mock(
        conf=conf, sparkContext=Mock(master=master, getCheckpointDir=lambda: None)
    )


def test_cluster_uses_configured_checkpoint_dir():
    spark = mock_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/"})
    assert get_scratch_dir(spark) == "hdfs:///shared"


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_without_checkpoint_dir_raises(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_dir(mock_session(master, {}))


def test_local_session_creates_checkpoint_dir():
    spark = mock_session("local[2]", {})
    scratch_dir = get_scratch_dir(spark)
    assert Path(scratch_dir).is_dir()
    spark.sparkContext.setCheckpointDir.assert_called_once_with(scratch_dir)


def test_materialise_writes_to_scratch_dir(spark):
    files = materialise(spark.range(3)).inputFiles()
    assert files and all(
        get_scratch_dir(spark).removeprefix("file:") in file for file in files
    )


def test_workspace_deletes_only_its_own_tables(spark):
    def files_exist(df):
        return any(Path(urlparse(file).path).exists() for file in df.inputFiles())

    external_df = materialise(spark.range(3))
    with Workspace(spark) as workspace:
        released_df = workspace.save(external_df)
        retained_df = workspace.save(external_df)
        even_df, odd_df = workspace.save_parts(
            external_df.selectExpr("id", "id % 2 AS part"), "part", (0, 1)
        )
        workspace.release(released_df, external_df, even_df)
        assert (
            not files_exist(released_df)
            and files_exist(retained_df)
            and odd_df.first().id == 1
        )
    assert (
        files_exist(external_df)
        and not files_exist(retained_df)
        and not files_exist(odd_df)
    )
