"""Session helpers shared by jobs and tests."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Review times, fetch times and month boundaries are defined in UTC.
UTC = "UTC"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "sitescope") -> SparkSession:
    """Create (or reuse) a session configured the way the library expects.

    On a cluster the deployment supplies master, memory and the checkpoint
    directory; this helper is mainly for local runs and tests.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", UTC)
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", os.environ.get("SITESCOPE_DRIVER_MEMORY", "8g"))
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC: all timestamps in the data are UTC."""
    if spark.conf.get("spark.sql.session.timeZone", None) != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint directory named by the cluster.

    The directory comes from ``spark.checkpoint.dir``. Only when it is unset
    (local runs, tests) is a fresh local folder created and registered.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if spark.sparkContext._jsc.sc().getCheckpointDir().isEmpty():
            spark.sparkContext.setCheckpointDir(configured)
        return configured
    current = spark.sparkContext._jsc.sc().getCheckpointDir()
    if not current.isEmpty():
        return current.get()
    local = tempfile.mkdtemp(prefix="sitescope-ckpt-")
    spark.sparkContext.setCheckpointDir(local)
    spark.conf.set("spark.checkpoint.dir", local)
    return local


def merge_joined(df: DataFrame) -> DataFrame:
    """``df`` with the hint that its joins shuffle and merge instead of broadcasting it.

    Spark guesses a table's size from its compressed files and the columns in use, and
    never counts the rows that ``explode`` adds. Tables that look small enough to broadcast
    can so fill the driver. An explicit ``broadcast`` on a derived table still wins.
    """
    return df.hint("merge")


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint directory and continue from the copy.

    Used after long derived-column chains (the LV95 projection): the copy is an
    optimizer barrier, so later filters and join keys read plain columns
    instead of having the whole formula inlined into them, and lineage stays
    short when an executor is lost.
    """
    checkpoint_dir(df.sparkSession)
    return merge_joined(df.checkpoint(eager=True))


def materialize_round(df: DataFrame) -> DataFrame:
    """Store one round of a loop as Parquet below the checkpoint directory and read it back.

    A checkpoint keeps the size that Spark guessed for its plan. A join multiplies the
    guesses of its sides, so in a loop of joins the number's length doubles each round,
    until it alone fills the driver. Files that are read again have their own size.
    """
    path = f"{checkpoint_dir(df.sparkSession).rstrip('/')}/rounds/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return merge_joined(df.sparkSession.read.schema(df.schema).parquet(path))
