"""Tests that intermediate files are written to storage shared by all executors."""

from pathlib import Path
from unittest.mock import Mock
from urllib.parse import unquote

import pytest

from wiretally.workspace import get_shared_folder, spool


def make_session(master, checkpoint_dir):
    session = Mock()
    session.conf.get.return_value = checkpoint_dir
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_uses_configured_checkpoint_dir():
    assert get_shared_folder(make_session("yarn", "hdfs:///work")) == "hdfs:///work"


def test_cluster_requires_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_session("yarn", None))


def test_local_mode_falls_back_to_temp_dir():
    session = make_session("local[2]", None)
    folder = get_shared_folder(session)
    assert Path(folder).is_dir()
    session.sparkContext.setCheckpointDir.assert_called_once_with(folder)


def test_spooled_rows_are_read_from_the_shared_folder(spark):
    files = [unquote(file) for file in spool(spark.range(5)).inputFiles()]
    assert files and all(
        get_shared_folder(spark).removeprefix("file:") in file for file in files
    )
