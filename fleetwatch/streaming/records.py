"""Streams of topic records into append-only Parquet tables, each record once.

Tables are written by Spark's Parquet streaming sink.  Its log names the files of
finished batches, and readers of the table's folder, batch or stream, take these
only: never files of a stopped attempt or of another writer.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from fleetwatch.session import arrow_filesystem

#: Records whose arrival is remembered together, in one bit each.
OFFSET_BLOCK = 1 << 13


def _first_of_block(block: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """The records of one block of offsets that no earlier batch held; ``state`` has a bit for each offset."""
    seen = np.zeros(OFFSET_BLOCK, bool)
    if state.exists:
        seen = np.unpackbits(np.frombuffer(zlib.decompress(state.get[0]), np.uint8)).astype(bool)
    for rows in batches:
        place = (rows["offset"] % OFFSET_BLOCK).to_numpy()
        new = ~seen[place] & ~rows["offset"].duplicated().to_numpy()
        seen[place] = True
        yield rows[new].drop(columns="block")
    state.update((zlib.compress(np.packbits(seen).tobytes()),))


def first_deliveries(topic: DataFrame) -> DataFrame:
    """Each record of a text topic stream once, however often and late it is delivered again.

    A record is known by its partition and offset.  Spark's state store keeps one
    compressed bitmap per block of offsets: a block that has arrived in full takes
    some 20 bytes, so the state stays small without forgetting anything.
    """
    # Text travels as bytes and time as a number, so that both come back exactly as they were.
    packed = topic.select("offset", "partition", F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"),
                          F.unix_micros("published_at").alias("published_at"))
    blocks = packed.withColumn("block", F.floor(F.col("offset") / F.lit(OFFSET_BLOCK)))
    new = blocks.groupBy("partition", "block").applyInPandasWithState(
        _first_of_block, packed.schema, "seen BINARY", "append", GroupStateTimeout.NoTimeout)
    return new.select("offset", "partition", F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"),
                      F.timestamp_micros("published_at").alias("published_at"))


def append_stream(rows: DataFrame, table: str, checkpoint: str, trigger: dict, *partition_by: str) -> StreamingQuery:
    """Append every row of a stream to a table exactly once, also across restarts from ``checkpoint``."""
    return (rows.writeStream.format("parquet").partitionBy(*partition_by).option("checkpointLocation", checkpoint)
            .trigger(**trigger).start(table))


def create_table(table: str) -> None:
    """Make a table's folder, so that it can be read before its first row."""
    filesystem, path = arrow_filesystem(table)
    filesystem.create_dir(path, recursive=True)


def follow_table(spark: SparkSession, table: str, schema: T.StructType | str, options: dict | None = None) -> DataFrame:
    """The rows of a table as a stream, in the order of the batches that append them."""
    create_table(table)
    return spark.readStream.schema(schema).options(**(options or {})).parquet(table)
