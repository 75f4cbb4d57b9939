"""Tests for shared directory resolution and handling of the caller's Spark session."""

from types import SimpleNamespace

import pytest

from spendmap import session
from spendmap.sources.jdbc import Database


def make_fake_session(master, conf):
    """Return a minimal SparkSession stub that can simulate a cluster. Its addresses are fake."""
    context = SimpleNamespace(master=master, folder=None)
    context.getCheckpointDir = lambda: context.folder
    context.setCheckpointDir = lambda path: setattr(context, "folder", path)
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_configured_shared_folder_is_used_as_checkpoint_dir():
    spark = make_fake_session("yarn", {session.SHARED_FOLDER_SETTING: "hdfs:///shared"})
    assert (
        session.get_shared_folder(spark)
        == spark.sparkContext.folder
        == "hdfs:///shared"
    )


def test_only_local_mode_falls_back_to_temp_dir():
    local_spark = make_fake_session("local[2]", {})
    assert session.get_shared_folder(local_spark) == session.get_shared_folder(
        local_spark
    )
    with pytest.raises(RuntimeError, match=session.SHARED_FOLDER_SETTING):
        session.get_shared_folder(make_fake_session("yarn", {}))


def test_embedded_database_is_rejected_on_cluster():
    with pytest.raises(RuntimeError, match="cannot reach an embedded database"):
        Database.configured(make_fake_session("yarn", {}))


def test_settings_are_restored_after_exception(spark):
    overrides = {"spark.sql.shuffle.partitions": "3", "spark.spendmap.anything": "1"}
    with pytest.raises(ZeroDivisionError), session.using_settings(spark, overrides):
        raise ZeroDivisionError
    assert [spark.conf.get(key, None) for key in overrides] == ["8", None]
