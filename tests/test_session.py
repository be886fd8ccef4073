from types import SimpleNamespace

import pytest

from gridtally.session import (
    SHUFFLE_PARTITIONS,
    SINGLE_MACHINE_DEFAULTS,
    apply_defaults,
    overridden,
    shared_folder,
    stream_settings,
    new_work_folder,
)


def make_unconfigured_session(master):
    context = SimpleNamespace(
        master=master, defaultParallelism=6, getCheckpointDir=lambda: None
    )
    return SimpleNamespace(conf={}, sparkContext=context)


def test_work_folder_is_under_checkpoint_dir(spark):
    assert new_work_folder(spark, "test").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_shared_folder_raises_on_cluster_without_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(make_unconfigured_session("yarn"))


def test_defaults_do_not_override_session_config(spark, setting):
    key = "spark.sql.files.openCostInBytes"
    setting(key, "999")
    apply_defaults(spark)
    assert key in SINGLE_MACHINE_DEFAULTS and spark.conf.get(key) == "999"


def test_state_store_partitions_default_to_core_count_only_in_local_mode(spark):
    assert stream_settings(make_unconfigured_session("local[6]")) == {
        SHUFFLE_PARTITIONS: "6"
    }
    assert (
        stream_settings(make_unconfigured_session("yarn"))
        == stream_settings(spark)
        == {}
    )


def test_overridden_config_is_restored_after_exception(spark):
    unset_key = "spark.sql.files.maxPartitionBytes"
    original = spark.conf.get(SHUFFLE_PARTITIONS)
    with pytest.raises(InterruptedError, match="77"), overridden(
        spark, {unset_key: "1m", SHUFFLE_PARTITIONS: "77"}
    ):
        raise InterruptedError(spark.conf.get(SHUFFLE_PARTITIONS))
    assert (spark.conf.get(unset_key, None), spark.conf.get(SHUFFLE_PARTITIONS)) == (
        None,
        original,
    )
