"""Session helpers: a tuned builder for jobs and tests, and the shared folder
that scratch tables, staged copies and streaming checkpoints live under."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str | None = None, app_name: str = "martforge",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the warehouse relies on.

    * AQE on, with partition coalescing and skew-join splitting, so a hot
      customer or product key is split at runtime instead of landing in one
      task.
    * UTC session time zone: every business date is derived in UTC.
    * The web UI stays off; nothing here needs a server.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def cluster_settings(shuffle_partitions: int = 20000) -> dict[str, str]:
    """Settings for loads over tens of terabytes.

    Shuffles start wide and AQE coalesces them to ~256 MB partitions, so
    neither the largest nor the smallest stage is mis-sized; a partition
    five times the median and above 1 GB counts as skewed and is split in
    joins; the product dimension is broadcast only while it stays under
    256 MB at run time, and sort-merge joined beyond that.
    """
    return {
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64m",
        "spark.sql.files.maxPartitionBytes": "256m",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1g",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "256m",
        "spark.sql.autoBroadcastJoinThreshold": "64m",
        "spark.sql.adaptive.rebalancePartitionsSmallPartitionFactor": "0.2",
    }


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Scratch tables and streaming checkpoints must survive the loss of an
    executor, so they go to this shared location, never to a machine-local
    temporary folder.  Raises when the session names none.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: the warehouse needs a shared "
            "folder for staged tables and checkpoints")
    return path.rstrip("/")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the shared folder for one run's scratch."""
    return f"{shared_dir(spark)}/martforge/{purpose}-{uuid.uuid4().hex[:12]}"


def stage(df: DataFrame, purpose: str, **options: str) -> DataFrame:
    """Write a table that several later steps read to the shared folder and
    read it back, so that it is computed once and outlives lost executors.
    ``options`` are those of Spark's Parquet writer."""
    path = scratch_path(df.sparkSession, purpose)
    df.write.options(**{"compression": "zstd", **options}).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
