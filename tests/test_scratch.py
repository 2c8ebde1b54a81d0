"""Tests for the storage location and cleanup of intermediate tables."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from shortbook.scratch import (
    CHECKPOINT_DIR_KEY,
    IterationScratchSpace,
    materialize,
    new_scratch_path,
    scratch_scope,
)
from shortbook.session import run_concurrently


def test_cluster_requires_shared_checkpoint_dir():
    spark_context = SimpleNamespace(
        master="yarn", applicationId="app-1", getCheckpointDir=lambda: None
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        new_scratch_path(SimpleNamespace(sparkContext=spark_context, conf={}), "rows")
    configured_session = SimpleNamespace(
        sparkContext=spark_context, conf={CHECKPOINT_DIR_KEY: "hdfs:///shared/"}
    )
    assert new_scratch_path(configured_session, "rows").startswith(
        "hdfs:///shared/shortbook-app-1/rows-"
    )


def test_scratch_scope_deletes_only_its_own_tables(spark):
    def files_exist(df):
        return all(Path(urlparse(uri).path).exists() for uri in df.inputFiles())

    unscoped_df = materialize(spark.range(3), "outside")
    with scratch_scope(spark):
        (scoped_df,) = run_concurrently(
            spark, lambda: materialize(spark.range(3), "inside")
        )
        assert files_exist(scoped_df)
    assert files_exist(unscoped_df)
    assert not files_exist(scoped_df)


def test_iteration_scratch_space_retains_only_last_step_tables(spark):
    scratch_space = IterationScratchSpace(spark)
    df = spark.range(3)
    paths = []
    for _ in range(3):
        with scratch_space.step():
            df = materialize(df.selectExpr("id + 1 AS id"), "step")
        paths.append(Path(urlparse(df.inputFiles()[0]).path))
    assert [path.exists() for path in paths] == [False, False, True]
    assert sorted(df.collect()) == [(3,), (4,), (5,)]
