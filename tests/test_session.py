"""Test scratch directories and streaming configuration in local and cluster modes."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from feedlens import session
from feedlens.sources import folders
from feedlens.streaming.feed import resume_feed_stream
from tests.support import assert_rows, expected_job_result

STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"


def test_scratch_data_is_written_to_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    assert Path(folders.work_folder(spark, "any")).parent == checkpoint_dir
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    df = folders.reliable_checkpoint(spark.range(3))
    assert (
        set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints and df.count() == 3
    )


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        folders.scratch_root(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_stream_defaults_respect_user_config_and_reset_on_exit(
    spark, configure, monkeypatch
):
    monkeypatch.setattr(session, "is_local", lambda _: False)
    with session.stream_defaults(spark):
        assert "RocksDB" in spark.conf.get(STATE_STORE_PROVIDER_KEY)
    assert spark.conf.get(STATE_STORE_PROVIDER_KEY, None) is None
    configure(STATE_STORE_PROVIDER_KEY, "my.Provider")
    with session.stream_defaults(spark):
        assert spark.conf.get(STATE_STORE_PROVIDER_KEY) == "my.Provider"


def test_state_survives_restarts_with_cluster_config(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr(session, "is_local", lambda _: False)
    expected = expected_job_result("resume_feed_stream", awkward_dir)
    assert_rows(resume_feed_stream(spark, awkward_dir), expected)


def test_scheduler_pool_is_set_only_when_unset(spark):
    def get_current_pool() -> str | None:
        return spark.sparkContext.getLocalProperty("spark.scheduler.pool")

    with session.scheduler_pool(spark, "outer"), session.scheduler_pool(spark, "inner"):
        assert get_current_pool() == "outer"
    assert get_current_pool() is None
