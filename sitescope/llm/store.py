"""Intermediate tables in the folder that the driver and all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from sitescope.session import checkpoint_dir


def new_folder(spark: SparkSession, name: str) -> str:
    """Path of a folder not used before, below ``spark.checkpoint.dir``."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to the shared folder and continue from the copy.

    The copy cuts the lineage: when an executor is lost, only tasks that read
    the table run again. Unlike ``checkpoint()`` it keeps column pruning.
    """
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
