"""Session settings and shared scratch locations.

Jobs never pick machine-local folders on their own: anything a job must
materialise (lineage cuts, staged exports made by a registered job) goes under
the checkpoint folder the cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job in the package relies on: adaptive execution re-plans
# joins and partition counts at run time and splits skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Shuffle partitions are coalesced towards this size and skewed ones split
    # to it; with ``spark.sql.shuffle.partitions`` set high enough for the
    # largest shuffle (its bytes / 128 MB), every reduce task stays near it.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    # Size checks behind every broadcast: the planner's static estimate and the
    # run-time measurement of adaptive execution must both stay under these.
    "spark.sql.autoBroadcastJoinThreshold": "32m",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "32m",
    # Task output stays in the job's temporary folder until the job commits, so
    # an append that fails part-way adds no files to the table it was adding to.
    "spark.hadoop.mapreduce.fileoutputcommitter.algorithm.version": "1",
}


def build_session(master: str | None = None, app_name: str = "starloom",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the package's recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    conf.setdefault("spark.ui.enabled", "false")
    conf.setdefault("spark.ui.showConsoleProgress", "false")
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster.

    Read from ``spark.checkpoint.dir``; a job fails early rather than guess a
    local path when the setting is missing.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for it")
    return root.rstrip("/")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh, never used folder path under the shared checkpoint folder."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{checkpoint_root(spark)}/starloom/{purpose}/{stamp}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """A DataFrame written under the shared checkpoint folder and read back, so that what follows neither repeats its
    work nor depends on executors that may be lost."""
    path = new_scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
