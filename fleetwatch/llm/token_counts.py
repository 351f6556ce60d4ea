"""Token counts that follow edits without encoding the whole text again.

A document's text is cut at white space into segments, and a tree over them
holds how many characters and tokens each subtree has.  An edit finds its
segments from the top, encodes those alone and corrects the sums above them.
The segment before is taken along if the edit touches the white space that
parts the two, since words may then grow together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwatch.llm.text import slices
from fleetwatch.llm.tokens import WordEncoder, word_encoder

SEGMENT = 512
_SPACE = " \t\n\r\x0b\x0c"


def segments(text: str) -> list[int]:
    """Where segments begin: at the start and at the first white space after every SEGMENT characters.

    A word that is longer stays whole.
    """
    starts = [0]
    while (at := starts[-1] + SEGMENT) < len(text):
        stop = at
        while stop < len(text) and text[stop] not in _SPACE:
            stop += 1
        if stop == len(text):
            break
        starts.append(stop)
    return starts


class CountTree:
    """Characters and tokens of a text by segment. ``sums[1]`` is the whole text, ``sums[size + i]`` segment ``i``."""

    def __init__(self, sums: np.ndarray):
        self.sums, self.size = sums, len(sums) // 2

    @classmethod
    def of(cls, characters: list[int], tokens: list[int]) -> CountTree:
        size = 1 << (len(characters) - 1).bit_length()
        sums = np.zeros((2 * size, 2), dtype=np.int64)
        sums[size:size + len(characters)] = np.column_stack([characters, tokens])
        while size > 1:
            size //= 2
            sums[size:2 * size] = sums[2 * size:4 * size:2] + sums[2 * size + 1:4 * size:2]
        return cls(sums)

    @property
    def tokens(self) -> int:
        return int(self.sums[1, 1])

    def find(self, at: int) -> tuple[int, int]:
        """The segment that holds character ``at`` (the last one, for the text's end), and where it starts."""
        node, start = 1, 0
        at = min(at, int(self.sums[1, 0]) - 1)
        while node < self.size:
            node *= 2
            if at >= start + self.sums[node, 0]:
                start += int(self.sums[node, 0])
                node += 1
        return node - self.size, start

    def put(self, segment: int, characters: int, tokens: int) -> None:
        node = segment + self.size
        change = np.array([characters, tokens]) - self.sums[node]
        while node:
            self.sums[node] += change
            node //= 2


def count_trees(texts: list[str], encoder: WordEncoder) -> list[CountTree]:
    cuts = [[*segments(t), len(t)] for t in texts]
    parts = [t[a:b].encode() for t, cut in zip(texts, cuts) for a, b in zip(cut, cut[1:])]
    counts = iter([len(ids) // encoder.dtype.itemsize for ids in encoder.encode(parts)])
    return [CountTree.of([b - a for a, b in zip(cut, cut[1:])], [next(counts) for _ in cut[1:]]) for cut in cuts]


def edit(text: str, tree: CountTree, changes: list[tuple[int, int, str]], encoder: WordEncoder) -> tuple[str, int]:
    """Replace ``text[start:end]`` for each ``(start, end, new)`` and correct ``tree``.

    Returns the new text and how many characters were encoded.  Positions are
    those of the old text.  A change that begins inside an earlier one is left out.
    """
    kept: list[tuple[int, int, str]] = []
    for start, end, new in sorted(changes):
        if not kept or start >= kept[-1][1]:
            kept.append((min(start, len(text)), min(max(end, start), len(text)), new))
    # Changes whose segments meet are encoded together.
    groups: list[list] = []
    for change in kept:
        first, begin = tree.find(max(change[0] - 1, 0))
        last, start = tree.find(max(change[1] - 1, change[0], 0))
        if start + tree.sums[tree.size + last, 0] <= change[1] < len(text):
            last, start = tree.find(change[1])  # the white space after the change stays with what it parts
        if groups and first <= groups[-1][1]:
            groups[-1][1] = max(last, groups[-1][1])
            groups[-1][3].append(change)
        else:
            groups.append([first, last, begin, [change]])
    out, at, encoded, updates = [], 0, 0, []
    for first, last, begin, some in groups:
        stop = begin + int(tree.sums[tree.size + first:tree.size + last + 1, 0].sum())
        parts, here = [], begin
        for start, end, new in some:
            parts += [text[here:start], new]
            here = end
        part = "".join([*parts, text[here:stop]])
        tokens = len(encoder.encode([part.encode()])[0]) // encoder.dtype.itemsize
        updates.append((first, last, len(part), tokens))
        encoded += len(part)
        out += [text[at:begin], part]
        at = stop
    for first, last, characters, tokens in updates:
        tree.put(first, characters, tokens)
        for segment in range(first + 1, last + 1):
            tree.put(segment, 0, 0)
    return "".join([*out, text[at:]]), encoded


def _some_at_a_time(texts: pa.Array, *others: pa.Array) -> Iterator[list[list]]:
    """The values of a batch's columns, a few MB of text at once, so that Python never holds the whole batch."""
    for part in slices(pc.fill_null(pc.binary_length(texts), 0).to_pylist()):
        yield [column[part].to_pylist() for column in (texts, *others)]


def with_counts(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``n_tokens`` and ``count_tree`` to ``docs``. A null text is empty and has no tokens."""
    @F.arrow_udf("struct<n_tokens:long,count_tree:binary>")
    def count(column: pa.Array) -> pa.Array:
        tokens, sums = [], []
        for (texts,) in _some_at_a_time(column):
            for tree in count_trees([t or "" for t in texts], word_encoder(tokenizer_path)):
                tokens.append(tree.tokens)
                sums.append(tree.sums.tobytes())
        return pa.StructArray.from_arrays([pa.array(tokens, pa.int64()), pa.array(sums, pa.binary())], ["n_tokens", "count_tree"])

    counted = docs.withColumn("_count", count("text"))
    return counted.withColumns({c: F.col(f"_count.{c}") for c in ("n_tokens", "count_tree")}).drop("_count")


def recount(docs: DataFrame, changes: Column, tokenizer_path: str) -> DataFrame:
    """Apply edits to the rows of ``with_counts``.

    ``changes`` is an array of ``(start, end, new)`` structs in code points of
    ``text``; null means none.  ``text``, ``n_tokens`` and ``count_tree`` follow, and
    ``n_encoded`` says how many characters had to be encoded.
    """
    kinds = {"text": pa.string(), "n_tokens": pa.int64(), "count_tree": pa.binary(), "n_encoded": pa.int64()}

    @F.arrow_udf("struct<text:string,n_tokens:long,count_tree:binary,n_encoded:long>")
    def apply(texts: pa.Array, trees: pa.Array, edits: pa.Array) -> pa.Array:
        encoder, done = word_encoder(tokenizer_path), [pa.array([], pa.struct(kinds.items()))]
        for some in _some_at_a_time(texts, trees, edits):
            rows = []
            for text, sums, changed in zip(*some):
                tree = CountTree(np.frombuffer(sums, dtype=np.int64).reshape(-1, 2).copy())
                text, encoded = edit(text or "", tree, [(c["start"], c["end"], c["new"]) for c in changed or []], encoder)
                rows.append((text, tree.tokens, tree.sums.tobytes(), encoded))
            done.append(pa.StructArray.from_arrays([pa.array(c, kind) for c, kind in zip(zip(*rows), kinds.values())], list(kinds)))
        return pa.concat_arrays(done)

    edited = docs.withColumn("_changes", changes).withColumn(
        "_after", F.when(F.size("_changes") > 0, apply("text", "count_tree", "_changes")))
    new = {c: F.coalesce(f"_after.{c}", c) for c in ("text", "n_tokens", "count_tree")}
    return edited.withColumns(new | {"n_encoded": F.coalesce("_after.n_encoded", F.lit(0))}).drop("_changes", "_after")
