"""Connected components of a graph given as pairs of nodes.

Nodes are ordered by a hash of their id, which is as good as a random order.
Each node keeps one link, to its least neighbour in that order, and hands its
other links down to this neighbour.  Handing down ends after a number of steps
that grows with the logarithm of the graph's size, whatever the shape of its
chains, and leaves every node with at most one link, upwards.  Following these
links, twice as far in each step, leads to the component's first node.

A node with very many neighbours loads no task: every batch of pairs is first
reduced to a forest, so a node comes up once per batch and not once per pair.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetwatch.session import stored

_LINKS = "a long, a_id long, b long, b_id long"


def roots(x: np.ndarray, y: np.ndarray, n: int) -> np.ndarray:
    """The least node that each of the nodes 0 to ``n - 1`` is linked with, for links ``(x[i], y[i])``."""
    root = np.arange(n)
    while len(x):
        x, y = root[x], root[y]
        open_ = x != y
        x, y = x[open_], y[open_]
        np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
        while (root[root] != root).any():
            root = root[root]
    return root


def forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One link from every node to the least node of its component, for links ``(a[i], b[i])``.

    Both ends are given as places in ``a`` followed by ``b``.
    """
    nodes, first, at = np.unique(np.concatenate([a, b]), return_index=True, return_inverse=True)
    root = roots(at[:len(a)], at[len(a):], len(nodes))
    child = np.flatnonzero(root != np.arange(len(nodes)))
    return first[child], first[root[child]]


def _forests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the links of each batch by one from every node to the first node of its component in the batch."""
    for batch in batches:
        a, a_id, b, b_id = (column.to_numpy() for column in batch.columns)
        child, root = forest(a, b)
        nodes, ids = np.concatenate([a, b]), np.concatenate([a_id, b_id])
        yield pa.RecordBatch.from_arrays(
            [pa.array(v) for v in (nodes[child], ids[child], nodes[root], ids[root])], ["a", "a_id", "b", "b_id"])


def _hand_down(links: DataFrame) -> DataFrame:
    """Keep each node's link to its least neighbour and tie its other neighbours below it to that one."""
    by_node = Window.partitionBy("a").orderBy("b")
    ranked = links.select(*links.columns, F.row_number().over(by_node).alias("place"), F.first("b").over(by_node).alias("least"),
                          F.first("b_id").over(by_node).alias("least_id"))
    moved = F.col("place") > 1
    return ranked.where(~moved | (F.col("b") != F.col("least"))).select(
        F.when(moved, F.col("b")).otherwise(F.col("a")).alias("a"),
        F.when(moved, F.col("b_id")).otherwise(F.col("a_id")).alias("a_id"),
        F.col("least").alias("b"), F.col("least_id").alias("b_id"), moved.alias("moved"))


def _follow(links: DataFrame) -> DataFrame:
    """Let each node's only link lead to where its neighbour's link leads."""
    above = links.select(F.col("a").alias("b"), F.col("b").alias("above"), F.col("b_id").alias("above_id"))
    return links.join(above, "b", "left").select(
        "a", "a_id", F.coalesce("above", "b").alias("b"), F.coalesce("above_id", "b_id").alias("b_id"),
        F.col("above").isNotNull().alias("moved"))


def _until_settled(links: DataFrame, step: Callable[[DataFrame], DataFrame], steps: int) -> DataFrame:
    """Repeat ``step`` until it moves no link; every ``steps`` of them the links are written to a work table."""
    while True:
        for _ in range(steps):
            links = step(links.select("a", "a_id", "b", "b_id"))
        links = stored(links, "links")
        if links.where("moved").isEmpty():
            return links


def components(pairs: DataFrame) -> DataFrame:
    """``node`` and ``component``, the least node reachable, for every node of the long pairs ``(a, b)``.

    Pairs may come in any order and more than once.  A pair of equal nodes, or
    with a null, is ignored.  No pairs give no rows.
    """
    links = pairs.where("a != b").select(
        F.xxhash64("a").alias("a"), F.col("a").alias("a_id"), F.xxhash64("b").alias("b"), F.col("b").alias("b_id"))
    links = _until_settled(links.mapInArrow(_forests, _LINKS), _hand_down, 3)
    links = _until_settled(links, _follow, 1)
    tops = links.groupBy("b").agg(F.least(F.min("a_id"), F.first("b_id")).alias("component"), F.first("b_id").alias("b_id"))
    tops = stored(tops, "components")
    return links.join(tops.select("b", "component"), "b").select(F.col("a_id").alias("node"), "component").union(
        tops.select(F.col("b_id").alias("node"), "component"))
