"""Token ids of a corpus as binary files for model training.

Ids are replaced by their rank in frequency, so that common ones take one
byte.  A document's ranks are stored in two streams: data bytes, one to four
for each rank with the least significant first, and control bytes, each
with the lengths of four ranks in two bits (length less one, first rank
lowest).  Readers decode whole documents by table lookup in numpy.

A file holds documents in ascending ``doc_id`` order, and so do the files in
the order of their ``shard`` numbers.  The container is Parquet, which Spark
commits whole and can write to any store.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetwatch.llm.tables import small_batches, stored, total_vector
from fleetwatch.llm.text import portions, utf8_bytes
from fleetwatch.llm.tokens import word_encoder

END_ID = 2
_LENGTHS = np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3


@dataclass
class TokenFiles:
    path: str
    id_of_rank: np.ndarray


def pack(ranks: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of a document's ranks."""
    ranks = ranks.astype("<u4")
    extra = (ranks > 0xFF).astype(np.uint8) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    padded = np.zeros(-(-len(ranks) // 4) * 4, dtype=np.uint8)
    padded[:len(ranks)] = extra
    control = padded.reshape(-1, 4) @ np.array([1, 4, 16, 64], dtype=np.uint8)
    used = np.arange(4) <= extra[:, None]
    return control.astype(np.uint8).tobytes(), ranks.view(np.uint8).reshape(-1, 4)[used].tobytes()


def unpack(control: bytes, data: bytes, count: int) -> np.ndarray:
    """The ``count`` ranks that ``pack`` stored."""
    extra = _LENGTHS[np.frombuffer(control, dtype=np.uint8)].ravel()[:count]
    out = np.zeros((count, 4), dtype=np.uint8)
    out[np.arange(4) <= extra[:, None]] = np.frombuffer(data, dtype=np.uint8)
    return out.view("<u4").ravel()


def write_token_files(docs: DataFrame, tokenizer_path: str, path: str, end_id: int = END_ID) -> TokenFiles:
    """Encode every whole ``text`` of ``docs``, append ``end_id`` and write the files under ``path``.

    A null text is empty and so has the end id alone.  Documents with equal
    ``doc_id`` stand next to each other, null ids come first, and an empty
    table gives no documents.
    """
    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        encoder, found = word_encoder(tokenizer_path), []
        last = np.array([end_id], dtype=encoder.dtype).tobytes()
        for part in portions(texts):
            found += [ids + last for ids in encoder.encode(utf8_bytes(part))]
        return pa.array(found, pa.binary())

    encoder = word_encoder(tokenizer_path)
    dtype, vocabulary = encoder.dtype, max(encoder.tokenizer.get_vocab_size(), end_id + 1)
    with small_batches(docs.sparkSession):
        raw = stored(docs.select("doc_id", encode("text").alias("ids")), "token-ids")

    def count(batches):
        total = np.zeros(vocabulary, dtype=np.int64)
        for batch in batches:
            for ids in batch.column(0).to_pylist():
                total += np.bincount(np.frombuffer(ids, dtype=dtype), minlength=vocabulary)
        yield pa.RecordBatch.from_pydict({"counts": pa.array([total.tobytes()], pa.binary())})

    with small_batches(docs.sparkSession):
        frequency = total_vector(raw.select("ids").mapInArrow(count, "counts binary"), vocabulary)
    id_of_rank = np.argsort(-frequency, kind="stable").astype("<u4")
    rank_of_id = np.empty_like(id_of_rank)
    rank_of_id[id_of_rank] = np.arange(vocabulary, dtype="<u4")
    ranks = docs.sparkSession.sparkContext.broadcast(rank_of_id)

    def code(batches):
        """Code the documents of a shard, and count the ids that stand before each in the shard."""
        held = 0
        for batch in batches:
            ids = [np.frombuffer(x, dtype=dtype) for x in batch.column("ids").to_pylist()]
            counts = np.array([len(x) for x in ids], dtype=np.int64)
            starts = held + np.cumsum(counts) - counts
            held += int(counts.sum())
            packed = [pack(ranks.value[x]) for x in ids]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("shard"), pa.array(starts), pa.array(counts),
                 *(pa.array([p[i] for p in packed], pa.binary()) for i in (0, 1))],
                ["doc_id", "shard", "start", "n_tokens", "control", "data"])

    coded = raw.repartitionByRange("doc_id").sortWithinPartitions("doc_id").withColumn("shard", F.spark_partition_id()).mapInArrow(
        code, "doc_id long, shard int, start long, n_tokens long, control binary, data binary")
    with small_batches(docs.sparkSession):
        coded.write.option("compression", "zstd").parquet(path)
    return TokenFiles(path, id_of_rank)


def read_token_files(spark: SparkSession, files: TokenFiles) -> DataFrame:
    """``doc_id``, ``start``, ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit) of every document.

    ``start`` counts the ids of all documents before it.
    """
    sent = spark.sparkContext.broadcast(files.id_of_rank)

    @F.arrow_udf("binary")
    def decode(control: pa.Array, data: pa.Array, counts: pa.Array) -> pa.Array:
        rows = zip(control.to_pylist(), data.to_pylist(), counts.to_pylist())
        return pa.array([sent.value[unpack(*row)].tobytes() for row in rows], pa.binary())

    coded = spark.read.parquet(files.path)
    shards = coded.groupBy("shard").agg(F.sum("n_tokens").alias("held"))
    # One short row for each file, so this stays small enough to send to every task.
    before = F.broadcast(shards.select("shard", (F.sum("held").over(Window.orderBy("shard")) - F.col("held")).alias("before")))
    return coded.join(before, "shard").select(
        "doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens",
        decode("control", "data", "n_tokens").alias("ids"))
