"""Tests for intermediate table storage, scratch cleanup and session config isolation."""

from unittest import mock

import pytest

from shelflake.session import (
    materialize,
    scratch_folder,
    get_shared_folder,
    with_session_settings,
)


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    [file_path] = materialize(spark.range(0, 3, 1, 1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file_path


def test_scratch_folder_cleanup_deletes_only_its_own_tables(spark, new_tables):
    with scratch_folder(spark) as scratch_dir:
        result_df = materialize(materialize(spark.range(3), within=scratch_dir))
        assert len(new_tables()) == 2
    assert len(new_tables()) == 1 and result_df.count() == 3


def test_scratch_tables_are_deleted_on_job_failure(spark, new_tables):
    with pytest.raises(InterruptedError), scratch_folder(spark) as scratch_dir:
        materialize(spark.range(3), within=scratch_dir)
        raise InterruptedError
    assert new_tables() == []


def test_get_shared_folder_raises_on_cluster_without_checkpoint_dir():
    cluster_session = mock.Mock()
    cluster_session.conf.get.return_value = (
        cluster_session.sparkContext.getCheckpointDir.return_value
    ) = None
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)


def test_job_settings_do_not_leak_into_caller_session(spark):
    caller_session = spark.newSession()
    conf_keys = ["spark.sql.shuffle.partitions", "spark.shelflake.own"]
    caller_session.conf.set(conf_keys[1], "kept")
    df = with_session_settings(caller_session.range(3), {conf_keys[0]: "3"})
    assert df.count() == 3
    assert [df.sparkSession.conf.get(key) for key in conf_keys] == ["3", "kept"]
    assert caller_session.conf.get(conf_keys[0]) == "8"
