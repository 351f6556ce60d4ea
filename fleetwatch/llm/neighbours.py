"""Approximate nearest neighbours with learned partitions.

A neighbour graph of a sample is cut into balanced parts that separate as few
neighbours as possible.  A small neural network learns which parts hold a
vector's neighbours.  It puts every row into its most probable part, and sends
a query to several, where all rows are compared exactly.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetwatch.llm.tables import stored

PARTS, HIDDEN = 16, 128
#: Rows that the partitions are learnt from. All rows are indexed.
SAMPLE_ROWS = 8_000
#: Least share of true neighbours that queries of the sample must find; it sets how many parts are searched.
RECALL = 0.97
#: Rows of a part, and queries, that are compared in one task.
ROWS, QUERIES = 20_000, 5_000


@dataclass
class Router:
    layers: list[np.ndarray]
    probes: int

    def scores(self, x: np.ndarray) -> np.ndarray:
        a, b, c, d = self.layers
        return np.maximum(x @ a + b, 0) @ c + d


def usable(rows: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` of the vectors that can be compared.

    Null, zero and non-finite vectors are left out, and those that differ in
    length from most others.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    good = rows.where("vec_id is not null").where(finite & F.exists("embedding", lambda x: x != 0)).select(
        "vec_id", "embedding")
    common = good.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return good.where(F.size("embedding") == (common["n"] if common else 0))


def neighbour_graph(x: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` rows of largest inner product with each row, itself left out."""
    out = []
    for at in range(0, len(x), 200):
        scores = x[at:at + 200] @ x.T
        scores[np.arange(len(scores)), at + np.arange(len(scores))] = -np.inf
        out.append(np.argpartition(-scores, k - 1, axis=1)[:, :k])
    return np.concatenate(out)


def balanced_parts(graph: np.ndarray, x: np.ndarray, parts: int, rounds: int = 25) -> np.ndarray:
    """Cut the graph into parts of nearly equal size, moving rows to where most of their neighbours are."""
    n, room = len(graph), -(-len(graph) * 21 // (20 * parts))
    rng = np.random.default_rng(1)
    wish = x @ x[rng.choice(n, parts, replace=False)].T
    part = None
    for _ in range(rounds + 1):
        if part is not None:
            near = np.bincount((np.arange(n)[:, None] * parts + part[graph]).ravel(), minlength=n * parts)
            near += np.bincount((graph * parts + part[:, None]).ravel(), minlength=n * parts)
            wish = near.reshape(n, parts) + 0.5 * (np.arange(parts) == part[:, None])
        order = np.argsort(-wish, axis=1)
        gain = np.take_along_axis(wish, order[:, :1], 1)[:, 0] - wish.mean(axis=1)
        new, left = np.empty(n, dtype=np.int64), np.full(parts, room)
        for i in np.argsort(-gain, kind="stable").tolist():
            choice = next(p for p in order[i].tolist() if left[p])
            new[i] = choice
            left[choice] -= 1
        if part is not None and (new == part).all():
            break
        part = new
    return part


def fit_router(x: np.ndarray, wanted: np.ndarray, epochs: int = 40) -> Router:
    """Train the network to give each part the share of a row's neighbours that it holds (``wanted``), by Adam."""
    rng = np.random.default_rng(2)
    scale = 1 / max(1e-12, float(np.sqrt((x * x).mean() * x.shape[1])))
    layers = [rng.standard_normal((x.shape[1], HIDDEN)) * scale * 1.4, np.zeros(HIDDEN),
              rng.standard_normal((HIDDEN, wanted.shape[1])) * HIDDEN**-0.5, np.zeros(wanted.shape[1])]
    first, second = [np.zeros_like(w) for w in layers], [np.zeros_like(w) for w in layers]
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(x))
        for at in range(0, len(x), 256):
            rows = order[at:at + 256]
            hidden = np.maximum(x[rows] @ layers[0] + layers[1], 0)
            out = hidden @ layers[2] + layers[3]
            p = np.exp(out - out.max(axis=1, keepdims=True))
            error = (p / p.sum(axis=1, keepdims=True) - wanted[rows]) / len(rows)
            back = (error @ layers[2].T) * (hidden > 0)
            step += 1
            for w, m, v, g in zip(layers, first, second, (x[rows].T @ back, back.sum(0), hidden.T @ error, error.sum(0))):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                w -= 0.003 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-9)
    return Router(layers, wanted.shape[1])


def train(rows: DataFrame, count: int, k: int = 20) -> Router:
    """Learn the partitions from about SAMPLE_ROWS rows. Few rows make a single part, searched whole."""
    share = min(1.0, SAMPLE_ROWS / max(count, 1))
    sample = rows.where(F.xxhash64("vec_id", F.lit(9)) / 2.0**64 + 0.5 <= share).orderBy("vec_id").select("embedding").collect()
    x = np.array([r["embedding"] for r in sample], dtype=np.float64)
    if len(x) < 50 * PARTS:
        size = x.shape[1] if len(x) else 1
        return Router([np.zeros((size, 1)), np.zeros(1), np.zeros((1, 1)), np.zeros(1)], 1)
    graph = neighbour_graph(x, k)
    part = balanced_parts(graph, x, PARTS)
    wanted = np.zeros((len(x), PARTS))
    np.add.at(wanted, (np.repeat(np.arange(len(x)), k), part[graph].ravel()), 1 / k)
    learnt = np.arange(len(x)) % 5 > 0
    router = fit_router(x[learnt], wanted[learnt])
    scores = router.scores(x)
    placed, asked = scores.argmax(axis=1), np.flatnonzero(~learnt)
    rank = np.argsort(np.argsort(-scores[asked], axis=1), axis=1)
    needed = np.take_along_axis(rank, placed[graph[asked]], axis=1)
    recall = [(needed < m).mean() for m in range(1, PARTS + 1)]
    router.probes = 1 + next(m for m, r in enumerate(recall) if r >= RECALL)
    return router


def nearest(key, queries: pa.Table, rows: pa.Table, k: int) -> pa.Table:
    """For each query the ``k`` rows of largest inner product, and those that tie with the last."""
    def matrix(table: pa.Table) -> np.ndarray:
        column = table.column("embedding").combine_chunks()
        return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)

    found = [], [], []
    if queries.num_rows and rows.num_rows:
        q, x = matrix(queries), matrix(rows)
        query_ids, row_ids = queries.column("query_id").to_numpy(), rows.column("vec_id").to_numpy()
        for at in range(0, len(q), 500):
            scores = q[at:at + 500] @ x.T
            scores[query_ids[at:at + 500, None] == row_ids[None, :]] = -np.inf
            last = np.full(len(scores), -np.inf)
            if len(x) > k:
                last = np.partition(scores, len(x) - k, axis=1)[:, len(x) - k]
            i, j = np.nonzero((scores >= (last - 1e-9 * (1 + np.abs(np.where(np.isfinite(last), last, 0))))[:, None])
                              & (scores > -np.inf))
            # Added up from the first component to the last, equal vectors get equal scores.
            exact = np.cumsum(q[at + i] * x[j], axis=1)[:, -1] if len(i) else np.zeros(0)
            for column, values in zip(found, (query_ids[at + i], row_ids[j], exact)):
                column.append(values)
    empty = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64), np.zeros(0)
    return pa.table(dict(zip(("query_id", "vec_id", "score"), (np.concatenate([e, *c]) for e, c in zip(empty, found)))))


def search(rows: DataFrame, is_query, k: int = 20) -> DataFrame:
    """The ``k`` nearest other rows of each row that ``is_query`` selects, by inner product in double precision.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; ties go to the
    smaller ``vec_id``.  Of equal vectors only the first ``k + 1`` ids can be in a
    result, so a vector with very many copies loads no task.
    """
    good = usable(rows)
    copy = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    different = stored(good.withColumn("copy", copy).where(F.col("copy") <= k + 1).drop("copy"), "vectors")
    count = different.count()
    router = train(different, count, k)
    sent = rows.sparkSession.sparkContext.broadcast(router)

    @F.arrow_udf("array<int>")
    def route(vectors: pa.Array) -> pa.Array:
        x = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
        order = np.argsort(-sent.value.scores(x), axis=1, kind="stable")[:, :sent.value.probes].astype(np.int32)
        return pa.array(order.tolist(), pa.list_(pa.int32()))

    asked = good.where(is_query).select(F.col("vec_id").alias("query_id"), "embedding", route("embedding").alias("parts"))
    placed = stored(different.select("vec_id", "embedding", route("embedding")[0].alias("part")), "vector-parts")
    largest = placed.groupBy("part").count().agg(F.max("count")).first()[0] or 0
    blocks = max(1, -(-largest // ROWS))
    groups = max(1, -(-good.where(is_query).count() // QUERIES))

    def each(n: int):
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    # Every block of a part's rows meets every group of the queries sent to that part.
    left = asked.select("query_id", "embedding", F.explode("parts").alias("part"),
                        F.pmod(F.xxhash64("query_id"), F.lit(groups)).cast("int").alias("group")).withColumn("block", each(blocks))
    right = placed.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")).withColumn("group", each(groups))
    keys = "part", "block", "group"
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(
        lambda key, a, b: nearest(key, a, b, k), "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
