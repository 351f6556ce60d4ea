"""SimHash near-duplicates: exact links between fingerprints that differ in a few bits.

Fingerprints are compared in tiles with numpy (exclusive or, then bit counts),
and two tiles whose population counts differ by more than the radius are
skipped.  A fingerprint has eight bytes, and two that differ in at most two
bits agree in at least six of them.  So tiles are cut from the fingerprints
that agree in six given bytes, once for each choice of six.  Such a group
holds at most 65,536 different fingerprints however large the table or a
family of copies is, and no link is lost.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwatch.llm.tables import small_batches, stored
from fleetwatch.llm.text import portions, utf8_bytes
from fleetwatch.operators.graph import components, forest

RADIUS = 2
SHINGLE_WORDS = 3
TILE = 1024


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of a text's word shingles, repeats included.

    Words are split at ASCII white space and A to Z are lower-cased.  Fewer
    words than a shingle has make one shingle; no word gives 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined, ends = b" ".join(words), np.cumsum([len(w) + 1 for w in words]) - 1
    span = min(shingle_words, len(words))
    last = ends[span - 1:].tolist()
    first = [0, *(ends[:len(last) - 1] + 1).tolist()]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in zip(first, last)], dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (a long with the 64 bits) of every row; a null text is empty."""
    @F.arrow_udf("long")
    def fingerprint(texts: pa.Array) -> pa.Array:
        found = np.array([simhash(t, shingle_words) for part in portions(texts) for t in utf8_bytes(part)], dtype=np.uint64)
        return pa.array(found.view(np.int64))

    return docs.select("doc_id", fingerprint("text").alias("fingerprint"))


def tile_links(values: np.ndarray, radius: int = RADIUS) -> tuple[np.ndarray, np.ndarray]:
    """All pairs within ``radius`` bits among different fingerprints, as two arrays."""
    counts = np.bitwise_count(values)
    order = np.argsort(counts, kind="stable")
    values, counts = values[order], counts[order].astype(int)
    left, right = [], []
    for i in range(0, len(values), TILE):
        a = values[i:i + TILE]
        for j in range(i, len(values), TILE):
            if counts[j] - counts[min(i + TILE, len(values)) - 1] > radius:
                break
            b = values[j:j + TILE]
            x, y = np.nonzero(np.bitwise_count(a[:, None] ^ b[None, :]) <= radius)
            keep = (x < y) | (i != j)
            left.append(a[x[keep]])
            right.append(b[y[keep]])
    return np.concatenate(left), np.concatenate(right)


def links(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Pairs ``(a, b)`` of fingerprints in ``prints`` that connect what differs in at most ``radius`` bits.

    Not every such pair is named, or a large group of near copies would give as many as its square.
    """
    kept = 8 - radius
    masks = [sum(0xFF << (8 * i) for i in chosen) for chosen in combinations(range(8), kept)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keys = prints.select("fingerprint").distinct().select("fingerprint", F.posexplode(F.array(
        *[F.col("fingerprint").bitwiseAND(F.lit(m)) for m in signed])).alias("choice", "shared")).select(
        F.xxhash64("choice", "shared").alias("tile"), "fingerprint")

    def compare(batches):
        rest = np.zeros((2, 0), dtype=np.int64)
        for batch in _and_end(batches):
            if batch is not None:
                rest = np.concatenate([rest, [batch.column(0).to_numpy(), batch.column(1).to_numpy()]], axis=1)
            edges = np.flatnonzero(np.diff(rest[0])) + 1
            ends = np.append(edges, rest.shape[1]) if batch is None else edges
            starts = np.insert(ends, 0, 0)[:-1]
            found = [tile_links(rest[1, s:e].view(np.uint64), radius) for s, e in zip(starts, ends) if e - s > 1]
            rest = rest[:, ends[-1]:].copy() if len(ends) else rest
            if found:
                a, b = (np.concatenate(side).view(np.int64) for side in zip(*found))
                nodes = np.concatenate([a, b])
                yield pa.RecordBatch.from_arrays([pa.array(nodes[end]) for end in forest(a, b)], ["a", "b"])

    return keys.repartition("tile").sortWithinPartitions("tile").mapInArrow(compare, "a long, b long")


def _and_end(batches):
    """The batches, then None."""
    yield from batches
    yield None


def near_duplicates(docs: DataFrame, radius: int = RADIUS, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of every row.

    ``component_id`` is the smallest doc_id that links lead to.  Equal texts
    share a fingerprint and so a component; empty texts have fingerprint 0 and
    link like any other.  Repeated rows stay as they are.
    """
    with small_batches(docs.sparkSession):
        prints = stored(fingerprints(docs, shingle_words), "fingerprints")
    least = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("component_id"))
    # Stored, so that no task compares fingerprints and joins groups at once, each in a Python worker of its own.
    joined = components(stored(links(prints, radius), "fingerprint-links"))
    members = least.join(joined, least.fingerprint == joined.node).select("fingerprint", "component", "component_id")
    lowest = members.groupBy("component").agg(F.min("component_id").alias("component_id"))
    linked = members.drop("component_id").join(lowest, "component").select(
        "fingerprint", F.col("component_id").alias("linked_id"))
    classes = stored(least.join(linked, "fingerprint", "left").select(
        "fingerprint", F.coalesce("linked_id", "component_id").alias("component_id")), "fingerprint-classes")
    return prints.join(classes, "fingerprint", "left").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
