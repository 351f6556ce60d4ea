"""Stretches of a text that repeat the same words over and over.

A run is a stretch of words with a smallest period q: words that stand q apart
are equal.  It holds its unit at least four times, and no neighbouring word
continues it.

The words are read once, in order.  A word's earlier occurrences say at which
lags the text matches itself there, and each lag that goes on matching is a
diagonal with a growing length.  When a word breaks a diagonal, its run is
complete.  Two rules keep the diagonals few, so that even a single word repeated
a million times takes time in proportion to its length:

* A diagonal of lag d opens only at every d-th word or so, and only if the 2 d
  words up to there are two equal halves.  A run is long enough to hold such a
  place, from which the diagonal's start is found backwards.
* A lag does not open inside a run of a smaller period, as its stretch would
  only repeat that run's.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwatch.llm.text import utf8_bytes

#: Fewest words of a run, and fewest times that it holds its unit.
WORDS, UNITS = 6, 4

_BASE, _MASK = 0xD6E8FEB86659FD93, (1 << 64) - 1

RESULT = "struct<runs: array<struct<start: bigint, length: bigint, period: bigint>>, collapsed: string>"


class _Halves:
    """Tells in one step whether two neighbouring stretches of equal length may be equal, by sums over word hashes."""

    def __init__(self, words: list[bytes]):
        values = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
        powers = np.full(len(words), _BASE, dtype=np.uint64)
        powers[:1] = 1
        powers = np.multiply.accumulate(powers)
        self.powers = powers.tolist()
        self.sums = [0, *np.cumsum(values * powers, dtype=np.uint64).tolist()]

    def alike(self, middle: int, size: int) -> bool:
        left = self.sums[middle] - self.sums[middle - size]
        return (left * self.powers[size] - self.sums[middle + size] + self.sums[middle]) & _MASK == 0


def find_runs(words: list[bytes]) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every run, by start, then period."""
    latest: dict[bytes, int] = {}
    earlier: list[int] = []
    diagonals: dict[int, int] = {}  # lag: first word that matches
    halves = None
    runs = []

    def close(lag: int, end: int) -> None:
        start = diagonals.pop(lag) - lag
        if end - start >= max(WORDS, UNITS * lag):
            runs.append((start, end - start, lag))

    for i, word in enumerate(words):
        if diagonals:
            for lag in [lag for lag in diagonals if words[i - lag] != word]:
                close(lag, i)
        at = latest.get(word, -1)
        earlier.append(at)
        latest[word] = i
        reach = min(2 * (i & -i), (i + 3) // 2)  # lags below this may open here
        for lag, first in diagonals.items():
            if i - first + 1 >= reach - 1:
                reach = min(reach, lag)
        while at > i - reach and at >= 0:
            lag, at = i - at, earlier[at]
            first = i - lag + 1
            if lag in diagonals or words[first] != words[first - lag]:
                continue
            if lag > 8:
                halves = halves or _Halves(words)
                if not halves.alike(first, lag):
                    continue
            if any(period < lag <= i - begin + 1 for period, begin in diagonals.items()):
                continue
            if words[first:i] != words[first - lag:i - lag]:
                continue
            while first > lag and words[first - 1] == words[first - 1 - lag]:
                first -= 1
            diagonals[lag] = first
    for lag in list(diagonals):
        close(lag, len(words))
    return sorted(runs, key=lambda run: (run[0], run[2]))


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words joined by one space, without those that stand in a run after its first unit."""
    kept, at = [], 0
    for start, end in sorted((start + period, start + length) for start, length, period in runs):
        if end > at:
            kept += words[at:max(at, start)]
            at = end
    return b" ".join(kept + words[at:])


def repeated_stretches(text: str | Column) -> Column:
    """``runs`` (start, length and period in words, from 0) and the ``collapsed`` text of a column of texts.

    Words are parted by ASCII white space and compared letter by letter.  The
    collapsed text holds each run's unit once, one space between words.  A null
    or blank text has no runs and collapses to an empty one.
    """
    @F.arrow_udf(RESULT)
    def examine(texts: pa.Array) -> pa.Array:
        rows = []
        for data in utf8_bytes(texts):
            words = data.split()
            runs = find_runs(words)
            rows.append({"runs": [dict(zip(("start", "length", "period"), run)) for run in runs],
                         "collapsed": collapse(words, runs).decode()})
        return pa.array(rows, pa.struct([
            ("runs", pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))),
            ("collapsed", pa.string())]))

    return examine(text)


def periodic_runs(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``runs`` and ``collapsed`` of every row, as ``repeated_stretches`` gives them."""
    return docs.select("doc_id", repeated_stretches("text").alias("found")).select("doc_id", "found.runs", "found.collapsed")
