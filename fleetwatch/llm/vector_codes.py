"""Short codes for vectors: each of a vector's parts is replaced by the number of its nearest codebook entry.

Components are rounded down to whole steps, so all distances and averages are
exact, whatever the order in which tasks add them up.

The nearest entry is found by equal-average search.  Entries are sorted by the
sum of their components.  Two vectors of d components whose sums differ by g
are at least g * g / d apart (squared), so the search starts at the part's own
sum, goes outwards on both sides, and ends where this bound exceeds the best
distance found.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwatch.llm.tables import total_vector
from fleetwatch.llm.vectors import common_length, finite, matrix

PARTS, ENTRIES, ROUNDS = 16, 64, 2
#: Steps per unit, and the largest component in steps for which all sums stay exact.
STEPS, LARGEST = 256, 1 << 22


def in_steps(vectors: pa.Array) -> np.ndarray:
    """The vectors' components in whole steps, rounded down."""
    steps = np.floor(STEPS * matrix(vectors))
    if len(steps) and np.abs(steps).max() > LARGEST:
        raise ValueError(f"a vector has a component beyond {LARGEST // STEPS:,}; scale the vectors before they are coded")
    return steps.astype(np.int64)


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row of ``parts`` its nearest row of ``entries`` (the first on a tie) and their squared distance."""
    size = entries.shape[1]
    sums = entries.sum(axis=1)
    order = np.argsort(sums, kind="stable")
    sums, own = sums[order], parts.sum(axis=1)
    best = np.full(len(parts), np.iinfo(np.int64).max)
    found = np.full(len(parts), len(entries))
    above = np.searchsorted(sums, own)
    sides = [(-1, np.arange(len(parts)), above - 1), (1, np.arange(len(parts)), above)]
    while sides:
        ahead = []
        for step, rows, at in sides:
            inside = (at >= 0) & (at < len(entries))
            rows, at = rows[inside], at[inside]
            gap = sums[at] - own[rows]
            # An entry may be exactly as far as the best one and come before it, so the search ends beyond the bound only.
            near = gap * gap <= np.minimum(best[rows], np.iinfo(np.int64).max // size) * size
            rows, at = rows[near], at[near]
            entry = order[at]
            distance = ((parts[rows] - entries[entry]) ** 2).sum(axis=1)
            better = (distance < best[rows]) | ((distance == best[rows]) & (entry < found[rows]))
            best[rows[better]], found[rows[better]] = distance[better], entry[better]
            if len(rows):
                ahead.append((step, rows, at + step))
        sides = ahead
    return found, best


def encode_rows(vectors: np.ndarray, books: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codes (one column per part) and squared distances, summed over the parts, of rows in whole steps."""
    codes, error = np.zeros((len(vectors), len(books)), dtype=np.int64), np.zeros(len(vectors), dtype=np.int64)
    for p, part in enumerate(np.split(vectors, len(books), axis=1)):
        codes[:, p], distance = nearest_entries(part, books[p])
        error += distance
    return codes, error


def usable(vectors: DataFrame, parts: int = PARTS) -> DataFrame:
    """The rows whose vector can be coded.

    Left out are null and empty vectors, those that hold null or non-finite
    components, those that differ in length from most others, and those whose
    length is no multiple of ``parts``.
    """
    good = vectors.where(finite("embedding")).where(F.size("embedding") % parts == 0)
    return good.where(F.size("embedding") == common_length(good, "embedding"))


def train(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks of ``usable`` rows, as an array of part, entry and component.

    They start as the parts of the ``entries`` smallest ``vec_id`` (of equal ids,
    the smaller vector first).  Each round assigns every part to its nearest
    entry and moves the entry to the average of its parts, rounded down; an
    entry without parts stays.  Fewer rows make fewer entries, no row none.
    Each task sends one sum per entry.
    """
    first = vectors.select("vec_id", "embedding").orderBy(F.asc_nulls_last("vec_id"), "embedding").limit(entries).toArrow()
    start = in_steps(first.column("embedding").combine_chunks())
    if not len(start):
        return np.zeros((parts, 0, 1), dtype=np.int64)
    books = np.stack(np.split(start, parts, axis=1))
    for _ in range(rounds):
        sums = total_vector(_part_sums(vectors, books), books.size + books.shape[0] * books.shape[1])
        counts = sums[books.size:].reshape(books.shape[:2])[..., None]
        books = np.where(counts > 0, sums[:books.size].reshape(books.shape) // np.maximum(counts, 1), books)
    return books


def _part_sums(vectors: DataFrame, books: np.ndarray) -> DataFrame:
    """For each task, the sums of the parts nearest to each entry, and how many there are."""
    sent = vectors.sparkSession.sparkContext.broadcast(books)

    def add(batches):
        books = sent.value
        sums, counts = np.zeros_like(books), np.zeros(books.shape[:2], dtype=np.int64)
        for batch in batches:
            rows = in_steps(batch.column(0))
            codes, _ = encode_rows(rows, books)
            for p, part in enumerate(np.split(rows, len(books), axis=1)):
                np.add.at(sums[p], codes[:, p], part)
                counts[p] += np.bincount(codes[:, p], minlength=books.shape[1])
        yield pa.RecordBatch.from_arrays([pa.array([sums.tobytes() + counts.tobytes()], pa.binary())], ["sums"])

    return vectors.select("embedding").mapInArrow(add, "sums binary")


def encode(vectors: DataFrame, books: np.ndarray) -> DataFrame:
    """Every row of ``vectors`` with ``code`` (one byte per part) and ``code_error``, the squared distance in steps.

    Columns of these names are replaced.
    """
    sent = vectors.sparkSession.sparkContext.broadcast(books)

    @F.arrow_udf("struct<code: binary, error: bigint>")
    def code(column: pa.Array) -> pa.Array:
        codes, error = encode_rows(in_steps(column), sent.value)
        return pa.StructArray.from_arrays(
            [pa.array([row.tobytes() for row in codes.astype(np.uint8)], pa.binary()), pa.array(error)], ["code", "error"])

    kept = [c for c in vectors.columns if c not in ("code", "code_error")]
    return vectors.withColumn("code", code("embedding")).select(
        *kept, F.col("code.code").alias("code"), F.col("code.error").alias("code_error"))


def decode(codes: Column | str, books: np.ndarray) -> Column:
    """The vector that a code stands for: its entries' components, in the vectors' own unit."""
    @F.arrow_udf("array<double>")
    def restore(column: pa.Array) -> pa.Array:
        rows = np.frombuffer(b"".join(column.to_pylist()), dtype=np.uint8).reshape(len(column), len(books))
        return pa.array((books[np.arange(len(books)), rows].reshape(len(rows), -1) / STEPS).tolist(), pa.list_(pa.float64()))

    return restore(codes)


def digest(books: np.ndarray) -> str:
    """SHA-256 of all components in order, written as decimal numbers with commas between them."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
