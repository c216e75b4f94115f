"""Helpers for keeping intermediate results in shared storage so that they survive executor loss."""

import re
import tempfile
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from shoplens.sources import filesystem


def shared_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may go without one."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if configured_dir is None and not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="shoplens-"))
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty shared folder that lasts until the application ends."""
    return filesystem.create_temp_folder(spark, shared_root(spark), purpose)


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame, for plans that read it several times or need a stable snapshot."""
    shared_root(df.sparkSession)
    return df.checkpoint()


def materialize_with_aggregates(
    df: DataFrame, *aggregates: Column
) -> tuple[DataFrame, list]:
    """Return the materialized DataFrame and the values of small aggregates, observed without an extra job."""
    observation = Observation()
    metrics = {f"value_{i}": aggregate for i, aggregate in enumerate(aggregates)}
    materialized_df = materialize(
        df.observe(
            observation, *[aggregate.alias(name) for name, aggregate in metrics.items()]
        )
    )
    return materialized_df, [observation.get[name] for name in metrics]


def run_concurrently(spark: SparkSession, *steps: Callable) -> list:
    """Run independent steps in threads and return their results. Overlapping their Spark jobs avoids idle cores."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
