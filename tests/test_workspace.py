"""Test the storage and cleanup of intermediate results, and concurrent execution of actions."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from idlemast.sources import folders
from idlemast.workspace import (
    materialize,
    scratch_scope,
    get_shared_dir,
    replace_materialized,
    run_concurrently,
)
from tests.comparing import assert_rows_equal


def make_fake_session(master: str, conf: dict[str, str]) -> SimpleNamespace:
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(conf=conf, sparkContext=context)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    assert (
        get_shared_dir(
            make_fake_session(master, {"spark.checkpoint.dir": "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(make_fake_session(master, {}))


def test_local_mode_without_checkpoint_dir_reuses_one_temp_dir():
    session = make_fake_session("local[2]", {})
    assert Path(get_shared_dir(session)).is_dir() and get_shared_dir(
        session
    ) == get_shared_dir(session)


def test_materialized_rows_are_read_from_shared_storage(spark):
    materialized_df = materialize(spark.range(3))
    assert_rows_equal(materialized_df, [(0,), (1,), (2,)])
    assert all(
        get_shared_dir(spark).removeprefix("file:") in file
        for file in materialized_df.inputFiles()
    )


def test_scratch_scope_deletes_only_its_own_tables(spark):
    unscoped_file = materialize(spark.range(1)).inputFiles()[0]
    with scratch_scope(spark):
        (scoped_file,) = run_concurrently(
            spark, lambda: materialize(spark.range(1)).inputFiles()[0]
        )
        assert folders.exists(spark, scoped_file)
    assert folders.exists(spark, unscoped_file) and not folders.exists(
        spark, scoped_file
    )


def test_replace_materialized_deletes_previous_state(spark):
    state_df = materialize(spark.range(1))
    previous_file, *_ = state_df.inputFiles()
    assert_rows_equal(
        replace_materialized(state_df, state_df.selectExpr("id + 1 AS id")), [(1,)]
    )
    assert not folders.exists(spark, previous_file)


def test_run_concurrently_returns_results_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(2).count, spark.range(5).count) == [2, 5]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(2).count, lambda: 1 / 0)
