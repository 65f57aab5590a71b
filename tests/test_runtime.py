"""Tests for shared scratch storage, DataFrame size estimation and executor-side dependencies."""

import subprocess
import sys
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark import cloudpickle

from modelwatch import runtime
from modelwatch.operators import rate_limit, state_changes
from tests.support import session_settings


def make_fake_session(master, conf):
    return SimpleNamespace(
        conf=conf,
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )


def test_shared_path_requires_checkpoint_dir_on_cluster():
    configured_session = make_fake_session("yarn", {"spark.checkpoint.dir": "/shared/"})
    assert runtime.new_shared_path(configured_session).startswith("/shared/modelwatch-")
    for master in ("yarn", "local-cluster[2,1,1024]"):
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            runtime.new_shared_path(make_fake_session(master, {}))


def test_scratch_tables_are_deleted_on_context_exit(spark):
    with runtime.scratch_tables(spark) as write_scratch:
        scratch_df = write_scratch(spark.range(3))
        result_df = runtime.materialize(scratch_df)
        path = Path(urlparse(scratch_df.inputFiles()[0]).path)
        assert path.exists()
    assert not path.parent.exists() and result_df.count() == 3


def test_only_inputs_of_known_small_size_are_broadcastable(spark):
    small_df = spark.range(1000)
    assert runtime.is_broadcastable(small_df.join(small_df, "id"))
    assert not runtime.is_broadcastable(spark.range(10**9).limit(1))
    unknown_size_df = spark.createDataFrame([(1,)], "id int")
    assert (
        not runtime.is_broadcastable(unknown_size_df)
        and runtime.estimate_num_partitions(unknown_size_df, 1) == 8
    )
    assert runtime.estimate_num_partitions(small_df, 100) == 80
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        assert not runtime.is_broadcastable(small_df)


def test_task_functions_unpickle_without_package_installed(tmp_path):
    task_functions = (rate_limit._throttle_partition, state_changes._replay_transitions)
    script = "import pickle, sys; sys.modules['modelwatch'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", script],
        input=cloudpickle.dumps(task_functions),
        cwd=tmp_path,
        check=True,
    )
