"""Intermediate results in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, count_if

from quoteloom.storage.files import SharedFileSystem

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
# Thread-local Spark property, inherited by child threads.
_STEPS_FOLDER_PROPERTY = "quoteloom.stepsFolder"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch directory path that all executors can access."""
    return f"{_get_scratch_root(spark)}/{prefix}-{uuid4().hex}"


@contextmanager
def temporary_steps(spark: SparkSession) -> Iterator[None]:
    """Delete data materialized in the block on exit. DataFrames derived from it must not be used afterwards."""
    sc = spark.sparkContext
    root = _get_scratch_root(spark)
    previous_dir = sc.getLocalProperty(_STEPS_FOLDER_PROPERTY)
    with SharedFileSystem(spark, root).temporary_folder(f"{root}/steps") as steps_dir:
        sc.setLocalProperty(_STEPS_FOLDER_PROPERTY, steps_dir)
        try:
            yield
        finally:
            sc.setLocalProperty(_STEPS_FOLDER_PROPERTY, previous_dir)


def _get_scratch_root(spark: SparkSession) -> str:
    """Use the checkpoint directory, falling back to the SQL warehouse unless that is a local path on a cluster."""
    root = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
        if (
            root.startswith(("file:", "/"))
            and spark.sparkContext.master.partition("[")[0] != "local"
        ):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
            )
    return f"{root.rstrip('/')}/quoteloom"


def write_and_read(frame: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame as Parquet and read it back. ``path`` must not already exist."""
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def materialize(frame: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch storage for reuse. The result survives executor loss and has a known size."""
    spark = frame.sparkSession
    parent_dir = spark.sparkContext.getLocalProperty(
        _STEPS_FOLDER_PROPERTY
    ) or _get_scratch_root(spark)
    return write_and_read(frame, f"{parent_dir}/step-{uuid4().hex}")


def materialize_with_metrics(
    frame: DataFrame, *metrics: Column
) -> tuple[DataFrame, *tuple[Any, ...]]:
    """Materialize a DataFrame and compute aggregate metrics over all its rows in the same job."""
    observation = Observation()
    names = [f"value_{i}" for i in range(len(metrics))]
    result_df = materialize(
        frame.observe(
            observation, *(metric.alias(name) for metric, name in zip(metrics, names))
        )
    )
    return result_df, *map(observation.get.get, names)


def materialize_counting(
    frame: DataFrame, condition: Column | None = None
) -> tuple[DataFrame, int]:
    """Materialize a DataFrame and count its rows, or only those matching ``condition``, in the same job."""
    return materialize_with_metrics(
        frame, count("*") if condition is None else count_if(condition)
    )
