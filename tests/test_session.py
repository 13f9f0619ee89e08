"""Tests for shared folder resolution and concurrent actions."""

from unittest.mock import Mock

import pytest

from schoolpulse.session import run_concurrently, new_scratch_folder, get_shared_folder


def make_mock_session(master, settings):
    context = Mock(master=master)
    context.getCheckpointDir.return_value = None
    return Mock(sparkContext=context, conf=settings)


def test_scratch_folders_and_checkpoints_use_configured_folder():
    spark = make_mock_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared"})
    first = new_scratch_folder(spark, "job")
    second = new_scratch_folder(spark, "job")
    assert first != second
    assert first.startswith("hdfs:///shared/job-")
    spark.sparkContext.setCheckpointDir.assert_called_with("hdfs:///shared")


def test_only_local_session_falls_back_to_temp_folder(monkeypatch, tmp_path):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    assert get_shared_folder(make_mock_session("local[2]", {})).startswith(
        str(tmp_path)
    )
    for master in ("yarn", "local-cluster[2,1,1024]"):
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            get_shared_folder(make_mock_session(master, {}))


def test_failed_action_does_not_cancel_other_actions(spark):
    other_action = Mock(__name__="other")
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1 / 0, other_action)
    other_action.assert_called_once()
