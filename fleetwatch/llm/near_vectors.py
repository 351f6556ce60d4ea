"""Near-duplicate vectors within groups, found with a pivot-permutation index.

A few vectors serve as pivots, none of them close to another: near copies would
all be equally near to several close pivots and could name different ones.  Every vector is described by its nearest pivots
in order, and written to the inverted lists of these pivots.  Two vectors that
point in nearly the same direction share most of them, so a pair is retrieved
if it shares at least SHARED pivots, and its cosine is then computed.

A pair is judged in one list only: that of the first pivot that both share.
Lists that are too long for one task are cut into blocks, and each pair of
blocks is a task of its own.  Tasks don't return pairs.  They return how many
links each vector has, and the links that hold their vectors together, so a
group of very many near copies gives as many rows as it has members.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwatch.llm.tables import stored
from fleetwatch.llm.vectors import common_length, finite, matrix
from fleetwatch.operators.graph import components, roots

#: Least cosine of a link.
COSINE = 0.98
#: Pivots that describe a vector, and how many of them two vectors must share to be compared.
NEAREST, SHARED = 10, 2
#: There is one pivot for so many different vectors, within these limits; they are the only sample that is taken.
ROWS_PER_PIVOT, FEWEST_PIVOTS, MOST_PIVOTS = 64, 64, 16_384
#: Largest cosine of two pivots.
APART = 0.8
#: Rows of a block, and rows that are compared at once in a task.
BLOCK, TILE = 8_192, 1_024


def usable(vectors: DataFrame) -> DataFrame:
    """The rows whose vector has a direction: no null, zero or non-finite ones, and none of another length than most."""
    good = vectors.where(finite("embedding")).where(F.exists("embedding", lambda x: x != 0))
    return good.where(F.size("embedding") == common_length(good, "embedding"))


def unit(vectors: pa.Array) -> np.ndarray:
    """The vectors scaled to length 1; the largest component goes first, so that no square overflows or vanishes."""
    rows = matrix(vectors)
    rows /= np.abs(rows).max(axis=1, keepdims=True) if len(rows) else 1
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def choose_pivots(different: DataFrame) -> np.ndarray:
    """A bounded sample of the different vectors, the same in every run, without those close to earlier ones."""
    wanted = min(MOST_PIVOTS, max(FEWEST_PIVOTS, different.count() // ROWS_PER_PIVOT))
    sample = different.select("embedding", F.xxhash64("embedding", F.lit(3)).alias("order")).orderBy("order").limit(wanted)
    rows = unit(sample.select("embedding").toArrow().column(0).combine_chunks())
    kept = np.ones(len(rows), dtype=bool)
    for i in range(len(rows)):
        if kept[i]:
            kept[i + 1:] &= rows[i + 1:] @ rows[i] <= APART
    return rows[kept]


def nearest_pivots(vectors: Column | str, pivots: np.ndarray, session) -> Column:
    """The numbers of each vector's nearest pivots, nearest first."""
    sent = session.sparkContext.broadcast(pivots)
    count = min(NEAREST, max(1, len(pivots)))

    @F.arrow_udf("array<int>")
    def describe(column: pa.Array) -> pa.Array:
        rows, found = unit(column), []
        for at in range(0, len(rows), 512):
            near = rows[at:at + 512] @ sent.value.T
            first = np.argpartition(-near, count - 1, axis=1)[:, :count]
            order = np.argsort(-np.take_along_axis(near, first, 1), axis=1, kind="stable")
            found.append(np.take_along_axis(first, order, 1))
        flat = np.concatenate(found) if found else np.zeros((0, count), int)
        return pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1) * count, pa.int32()), pa.array(flat.ravel(), pa.int32()))

    return describe(vectors)


def _shared(left: np.ndarray, right: np.ndarray, pivot: int) -> np.ndarray:
    """Which pairs of rows share enough pivots, ``pivot`` being the first that they share."""
    names = np.unique(np.concatenate([left, right]))
    weights = np.where(names < pivot, NEAREST + 1, 1).astype(np.float32)

    def marks(rows: np.ndarray) -> np.ndarray:
        held = np.zeros((len(rows), len(names)), dtype=np.float32)
        np.put_along_axis(held, np.searchsorted(names, rows), 1, axis=1)
        return held

    count = (marks(left) * weights) @ marks(right).T
    return (count >= min(SHARED, left.shape[1])) & (count <= NEAREST)


def compare_list(pivot: int, side: np.ndarray, copies: np.ndarray, pivots: np.ndarray, rows: np.ndarray,
                 cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """How many copies each row of a list is linked with, and the first row that links lead to.

    ``side`` is 0 for all rows if the list is whole.  Else the rows are those of
    two blocks, 1 and 2, and only pairs across them are compared.
    """
    order = np.argsort(side, kind="stable")
    first, second = (order, order) if side[0] == 0 else (order[side[order] == 1], order[side[order] == 2])
    counts, top = np.zeros(len(rows), dtype=np.int64), np.arange(len(rows))
    for i in range(0, len(first), TILE):
        a = first[i:i + TILE]
        for j in range(i if first is second else 0, len(second), TILE):
            b = second[j:j + TILE]
            candidates = _shared(pivots[a], pivots[b], pivot)
            if first is second and i == j:
                candidates = np.triu(candidates, 1)
            if candidates.any():
                x, y = np.nonzero(candidates & (rows[a] @ rows[b].T >= cosine))
                counts[a] += np.bincount(x, copies[b[y]], len(a)).astype(np.int64)
                counts[b] += np.bincount(y, copies[a[x]], len(b)).astype(np.int64)
                top = roots(top[a[x]], top[b[y]], len(rows))[top]
    return counts, top


def _compare_lists(table: pa.Table, cosine: float) -> pa.RecordBatch:
    """``compare_list`` for each tile of ``table``, whose rows are sorted by tile."""
    tile, pivot, side, node, copies = (table.column(c).to_numpy() for c in ("tile", "pivot", "side", "node", "copies"))
    near = table.column("pivots").combine_chunks()
    near = near.flatten().to_numpy().reshape(len(near), -1)
    rows = unit(table.column("embedding").combine_chunks())
    edges = [0, *(np.flatnonzero(np.diff(tile)) + 1).tolist(), len(tile)]
    found = [[np.zeros(0, np.int64)] * 3]
    for a, b in zip(edges[:-1], edges[1:]):
        counts, top = compare_list(pivot[a], side[a:b], copies[a:b], near[a:b], rows[a:b], cosine)
        linked = counts > 0
        found.append([node[a:b][linked], node[a:b][top[linked]], counts[linked]])
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], ["node", "top", "links"])


def _compare(cosine: float):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.Table] = []  # rows of the last tile, which the next batch may continue
        for batch in batches:
            if batch.num_rows:
                table = pa.concat_tables([*waiting, pa.Table.from_batches([batch])])
                edges = np.flatnonzero(np.diff(table.column("tile").to_numpy()))
                last = int(edges[-1]) + 1 if len(edges) else 0
                if last:
                    yield _compare_lists(table.slice(0, last), cosine)
                waiting = [table.slice(last)]
        for table in waiting:
            yield _compare_lists(table, cosine)

    return compare


def links(different: DataFrame, cosine: float = COSINE) -> DataFrame:
    """``node``, ``top`` and ``links`` of linked vectors, for ``different`` rows (node, group, embedding, copies, pivots).

    ``links`` adds up to the copies of all vectors that a vector is linked with.
    The pairs (node, top) connect what links connect.
    """
    # Two vectors that share SHARED pivots don't meet first in the list of one of their last pivots.
    lists = different.withColumn("pivot", F.explode(F.slice(F.array_sort("pivots"), 1, F.greatest(
        F.lit(1), F.size("pivots") - (SHARED - 1)))))
    long = stored(lists.groupBy("group", "pivot").count().where(F.col("count") > BLOCK).select(
        "group", "pivot", F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks")), "long-lists")
    dealt = lists.join(long, ["group", "pivot"], "left").withColumn("blocks", F.coalesce("blocks", F.lit(1))).withColumn(
        "own", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    tiles = dealt.select(
        F.xxhash64("group", "pivot", F.least("own", "other"), F.greatest("own", "other")).alias("tile"), "pivot",
        F.when(F.col("own") == F.col("other"), 0).when(F.col("own") < F.col("other"), 1).otherwise(2).alias("side"), "node", "copies", "pivots", "embedding")
    return tiles.repartition("tile").sortWithinPartitions("tile").mapInArrow(_compare(cosine), "node long, top long, links long")


def near_duplicates(vectors: DataFrame, group: str, cosine: float = COSINE) -> DataFrame:
    """``vec_id``, ``n_links`` and ``component_id`` of every row of ``vectors``.

    Rows are linked if they have the same ``group``, which isn't null, and a
    cosine of at least ``cosine``.  Vectors that are null, empty, zero, hold null
    or non-finite components or differ in length from most others have no links.
    Equal vectors are linked, also where a ``vec_id`` repeats; rows without a
    ``vec_id`` take part, but give no component its id.
    """
    rows = vectors.select("vec_id", F.col(group).alias("group"), "embedding")
    # Equal vectors have equal keys, so the vector itself needn't be in the last join.
    keys = [F.xxhash64("embedding").alias("key"), F.xxhash64("embedding", F.lit(1)).alias("key_2")]
    good = usable(rows.where("group is not null")).select("vec_id", "group", "embedding", *keys)
    different = good.groupBy("group", "key", "key_2", "embedding").agg(
        F.count("*").alias("copies"), F.min("vec_id").alias("first_id"))
    different = stored(different.withColumn("node", F.monotonically_increasing_id()), "different-vectors")
    pivots = choose_pivots(different)
    found = stored(links(different.withColumn("pivots", nearest_pivots("embedding", pivots, vectors.sparkSession)), cosine),
                   "vector-links")
    tied = components(found.select(F.col("node").alias("a"), F.col("top").alias("b")))
    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    classes = different.drop("embedding").join(counts, "node", "left").join(tied, "node", "left").withColumn(
        "component", F.coalesce("component", "node"))
    classes = stored(classes, "vector-classes")
    least = classes.groupBy("component").agg(F.min("first_id").alias("component_id"))
    classes = stored(classes.join(least, "component").select(
        "group", "key", "key_2", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id"),
        "vector-components")
    return rows.select("vec_id", "group", *keys).join(classes, ["group", "key", "key_2"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
