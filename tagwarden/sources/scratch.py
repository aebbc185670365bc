"""Scratch tables in the cluster's shared checkpoint directory, which survives executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from typing import ParamSpec

from pyspark.sql import DataFrame, SparkSession

from tagwarden.sources.files import TemporaryFolder

Arguments = ParamSpec("Arguments")

_scoped_temp_folders: ContextVar[list[TemporaryFolder]] = ContextVar("made_in_scope")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(
        TemporaryFolder(spark, f"file://{tempfile.gettempdir()}", "tagwarden").path
    )
    return sc.getCheckpointDir()


def materialize(df: DataFrame) -> DataFrame:
    """Write the DataFrame to a scratch Parquet table and read it back.

    This truncates the lineage, freezes non-deterministic columns, and allows column pruning in
    later scans. The files are kept until the application, or an enclosing `scratch_scope`, ends.
    """
    spark = df.sparkSession
    folder = TemporaryFolder(spark, get_checkpoint_dir(spark), "scratch")
    _scoped_temp_folders.get([]).append(folder)
    df.write.mode("append").parquet(folder.path)
    return spark.read.schema(df.schema).parquet(folder.path)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's scratch tables on exit, so that long-running applications do not exhaust storage."""
    temp_folders: list[TemporaryFolder] = []
    token = _scoped_temp_folders.set(temp_folders)
    try:
        yield
    finally:
        _scoped_temp_folders.reset(token)
        for folder in temp_folders:
            folder.remove()


def self_contained(
    job: Callable[Arguments, DataFrame],
) -> Callable[Arguments, DataFrame]:
    """Decorate a job to materialize its result and delete its intermediate scratch tables."""

    @wraps(job)
    def wrapper(*args: Arguments.args, **kwargs: Arguments.kwargs) -> DataFrame:
        outer_scope_folders = _scoped_temp_folders.get([])
        with scratch_scope():
            result_df = materialize(job(*args, **kwargs))
            outer_scope_folders.append(_scoped_temp_folders.get().pop())
        return result_df

    return wrapper
