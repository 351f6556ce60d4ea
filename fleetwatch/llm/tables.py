"""Work tables in the shared checkpoint folder, and sums of vectors over tasks."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from fleetwatch.session import work_path

BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"
#: Tasks that share the adding of vectors before a last one adds up theirs.
ADDING_TASKS = 16


@contextmanager
def small_batches(spark: SparkSession, size: int = 4 << 20) -> Iterator[None]:
    """Jobs that run within send Python about ``size`` bytes at a time, or one longer row.

    Spark and its Python worker each hold a batch more than once, and 10,000 long
    texts, Spark's usual batch, take much of an executor's memory.  A limit that the
    session has already stays.
    """
    if spark.conf.get(BATCH_LIMIT, None) is not None:
        yield
        return
    spark.conf.set(BATCH_LIMIT, str(size))
    try:
        yield
    finally:
        spark.conf.unset(BATCH_LIMIT)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once under the checkpoint folder and read it back.

    Cuts the lineage: a lost executor costs no more than a read of this
    table, because the folder is shared storage.
    """
    path = work_path(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def total_vector(df: DataFrame, size: int) -> np.ndarray:
    """Add up the int64 vectors in the only (binary) column of ``df``.

    Tasks send one vector each, and two more steps add them, so the driver
    receives a single vector of ``size`` numbers.  Each step is a stage of its
    own: a task with two steps in Python needs two workers, which stay and fill
    an executor's memory with what later jobs keep in each.
    """
    def add(batches):
        total = None
        for batch in batches:
            for vector in batch.column(0).to_pylist():
                total = np.frombuffer(vector, dtype=np.int64) + (0 if total is None else total)
        if total is not None:
            yield pa.RecordBatch.from_pydict({"total": pa.array([total.tobytes()], pa.binary())})

    for tasks in (ADDING_TASKS, 1):
        df = df.repartition(tasks).mapInArrow(add, "total binary")
    with small_batches(df.sparkSession):
        rows = df.collect()
    return np.frombuffer(rows[0][0], dtype=np.int64).copy() if rows else np.zeros(size, dtype=np.int64)
