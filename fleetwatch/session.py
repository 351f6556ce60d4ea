"""Session helpers: a configured SparkSession and a shared work folder.

Jobs that write intermediate tables, archives or streaming checkpoints put
them under the folder the cluster names in ``spark.checkpoint.dir`` (the
SparkContext checkpoint directory).  That folder must be on shared storage
(HDFS, S3, a mounted volume) so that the files survive the loss of any
executor.  Only a local-mode session without a configured folder gets a
fresh temporary one, which is what tests and single-machine runs use.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str | None = None, app_name: str = "fleetwatch",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for.

    AQE coalesces small shuffle partitions, splits skewed join partitions
    (one drone may send a large share of all messages) and turns a shuffled
    join into a broadcast only when the measured side is small.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        # Lets Spark take MIN, MAX and COUNT from Parquet footers where the reader supports it.
        "spark.sql.parquet.aggregatePushdown": "true",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and work tables.

    Reads the session's checkpoint directory.  A local-mode session without
    one gets a new temporary folder; on a cluster the setting is required.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a shared folder: fleetwatch keeps checkpoints and work tables there")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="fleetwatch-"))
    return sc.getCheckpointDir()


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the checkpoint root for one job run."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/work/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once under the checkpoint root and read it back.

    Cuts the lineage: a lost executor costs no more than a read of this
    table, because the folder is shared storage.
    """
    path = work_path(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def arrow_filesystem(path: str):
    """A ``pyarrow.fs`` filesystem and in-filesystem path for a Spark-style path (plain, file:, hdfs:, s3:)."""
    from pyarrow import fs as pafs
    if path.startswith("file:") and not path.startswith("file://"):
        path = "file:///" + path[len("file:"):].lstrip("/")
    elif "://" not in path:
        path = "file://" + os.path.abspath(path)
    return pafs.FileSystem.from_uri(path)
