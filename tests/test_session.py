"""Tests that scratch folders use shared storage and that ``temporary_stages`` deletes only its own files."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from scanfold.session import (
    fits_broadcast,
    materialize,
    repartition_if_small,
    new_scratch_folder,
    temporary_stages,
)
from scanfold.sources import storage


def test_scratch_folder_is_under_session_checkpoint_dir(spark):
    assert new_scratch_folder(spark, "x").startswith(
        f"file:{spark.conf.get('spark.checkpoint.dir')}/"
    )


def test_cluster_without_checkpoint_dir_raises():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        new_scratch_folder(cluster_session, "x")


def test_temporary_stages_deletes_only_its_own_files(spark):
    existing_df = materialize(spark.range(3))
    with temporary_stages():
        temp_files = materialize(existing_df).inputFiles()
        assert all(map(storage.exists, temp_files))
    assert not any(map(storage.exists, temp_files)) and existing_df.count() == 3


def test_large_inputs_are_not_broadcast_or_repartitioned(spark):
    small_df = spark.range(10, numPartitions=1)
    large_df = spark.range(10**10)
    assert fits_broadcast(small_df) and not fits_broadcast(large_df)
    assert (
        repartition_if_small(small_df, "id") is not small_df
        and repartition_if_small(large_df, "id") is large_df
    )
