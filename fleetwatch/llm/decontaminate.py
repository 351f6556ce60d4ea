"""Find benchmark items in documents by latent semantic retrieval.

1. Words are hashed into features, and their passage frequency is counted over
   all documents.
2. The benchmark's passages become TF-IDF vectors.  A distributed randomised
   SVD gives the latent space that tells them apart.
3. Every passage of every document is compared with them by cosine in that
   space.  Only passages with fewer words of the benchmark around them than
   any match needs are left out first.
4. Candidates are checked word by word: the longest common subsequence with the
   item must cover most of it; a paraphrase, which covers less, must also keep
   the item's answer, its last words.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwatch.llm.tables import small_batches, total_vector
from fleetwatch.llm.text import portions, word_hashes

FEATURE_BITS = 16
#: Words in a passage; a new one begins every STRIDE words.
PASSAGE, STRIDE = 32, 16
RANK, OVERSAMPLED = 256, 32
#: Least cosine of a candidate.
COSINE = 0.6
#: Least share of an item's words in the common subsequence, as it stands and for a paraphrase with its answer.
COPIED, PARAPHRASED = 0.8, 0.6
ANSWER_WORDS = 5
#: Items searched for in one pass over the documents; a larger benchmark takes several.
ITEMS_PER_PASS = 50_000
#: Passages compared at a time, so that their words' vectors fit a processor's cache.
GROUP = 64


@dataclass
class Index:
    ids: list[int]
    words: list[np.ndarray]       # each item's word hashes
    item_of: np.ndarray           # the item of each benchmark passage
    basis: np.ndarray             # feature's row -> latent dimensions, times its idf; the last row is zero
    row_of: np.ndarray            # feature -> row of basis, or -1 (the zero row) if no item has it
    latent: np.ndarray            # benchmark passages in the latent space, unit length
    shortest: int                 # words in the shortest and in the longest item
    longest: int


def _features(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)


def _starts(length: int) -> range:
    """Where a text's passages begin; the last one may be short."""
    return range(0, max(1, length - PASSAGE + STRIDE), STRIDE)


def _blocks(rows: np.ndarray, least: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Lay the words of several texts out in blocks of STRIDE, each text from a new block on.

    ``rows`` names each word's text.  Returns the place of every word, and the first
    block of each text that has words, with the number of blocks at the end.  A text
    takes ``least`` blocks or more.
    """
    first = np.flatnonzero(np.diff(rows, prepend=-1))
    length = np.diff(first, append=len(rows))
    starts = np.concatenate([[0], np.cumsum(np.maximum(-(-length // STRIDE), least))])
    return np.arange(len(rows)) + np.repeat(starts[:-1] * STRIDE - first, length), starts


def passage_frequency(docs: DataFrame) -> np.ndarray:
    """For each feature, the number of blocks of STRIDE words in all documents that hold it; the total comes last."""
    size = 1 << FEATURE_BITS

    def count(batches):
        total = np.zeros(size + 1, dtype=np.int64)
        for batch in batches:
            for part in portions(batch.column(0)):
                hashes, rows = word_hashes(part)
                if not len(hashes):
                    continue
                place, starts = _blocks(rows)
                blocks = np.full((starts[-1], STRIDE), size, dtype=np.int32)
                blocks.ravel()[place] = _features(hashes)
                blocks.sort(axis=1)
                blocks[:, 1:][blocks[:, 1:] == blocks[:, :-1]] = size  # a block counts a repeated feature once
                total[:size] += np.bincount(blocks.ravel(), minlength=size + 1)[:size]
                total[size] += starts[-1]
        yield pa.RecordBatch.from_pydict({"counts": pa.array([total.tobytes()], pa.binary())})

    with small_batches(docs.sparkSession):
        return total_vector(docs.select("text").mapInArrow(count, "counts binary"), size + 1)


def _vectors(hashes: np.ndarray, row_of: np.ndarray, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows of the basis and TF-IDF weights of a passage's words (a repeated word adds up), for unit length."""
    features, times = np.unique(_features(hashes), return_counts=True)
    weight = times * idf[features]
    return row_of[features], (weight / (np.linalg.norm(weight) or 1)).astype(np.float32)


def latent_space(items: DataFrame, row_of: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Right singular vectors (feature x dimension) of the TF-IDF matrix of all passages in ``items``.

    Two passes add up ``A'(A M)`` over tasks, with ``M`` a random matrix at first
    and an orthogonal basis of the result after that; a small eigenproblem on
    the driver turns the last result into singular vectors.
    """
    size = int(row_of.max()) + 1
    width = min(RANK + OVERSAMPLED, size)
    scale = 1 << 24  # sums are kept as integers, so the order of tasks doesn't change them
    matrix = np.linalg.qr(np.random.default_rng(3).standard_normal((size, width)))[0]
    for _ in range(2):
        sent = items.sparkSession.sparkContext.broadcast(matrix)

        def multiply(batches, sent=sent):
            total = np.zeros((size, width))
            for batch in batches:
                hashes, rows = word_hashes(batch.column(0))
                for words in np.split(hashes, np.searchsorted(rows, np.arange(1, batch.num_rows))):
                    for at in _starts(len(words)) if len(words) else ():
                        where, weight = _vectors(words[at:at + PASSAGE], row_of, idf)
                        total[where] += np.outer(weight, weight @ sent.value[where])
            yield pa.RecordBatch.from_pydict(
                {"sums": pa.array([np.rint(total * scale).astype(np.int64).tobytes()], pa.binary())})

        product = total_vector(items.select("text").mapInArrow(multiply, "sums binary"), size * width)
        product = product.reshape(size, width) / scale
        previous, matrix = matrix, np.linalg.qr(product)[0]
    values, vectors = np.linalg.eigh(previous.T @ product)
    return (previous @ vectors[:, np.argsort(-values)[:RANK]]).astype(np.float32)


def build_index(items: DataFrame, frequency: np.ndarray) -> Index | None:
    """The search index of benchmark ``items`` (``item_id``, ``text``), or None if they hold no word."""
    rows = items.select("item_id", "text").where("item_id is not null").dropDuplicates(["item_id", "text"]).collect()
    texts = pa.array([r["text"] for r in rows], pa.string())
    hashes, owner = word_hashes(texts)
    if not len(hashes):
        return None
    words = np.split(hashes, np.searchsorted(owner, np.arange(1, len(rows))))
    idf = np.log((frequency[-1] + 1) / (frequency[:-1] + 1)).astype(np.float32) + 0.01
    row_of = np.full(1 << FEATURE_BITS, -1)
    used = np.unique(_features(hashes))
    row_of[used] = np.arange(len(used))
    basis = latent_space(items, row_of, idf)
    latent, item_of = [], []
    for i, own in enumerate(words):
        for at in _starts(len(own)) if len(own) else ():
            where, weight = _vectors(own[at:at + PASSAGE], row_of, idf)
            latent.append(weight @ basis[where])
            item_of.append(i)
    latent = np.array(latent)
    latent /= np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-9)
    sizes = [len(own) for own in words if len(own)]
    return Index([r["item_id"] for r in rows], words, np.array(item_of), np.pad(basis * idf[used, None], ((0, 1), (0, 0))), row_of, latent,
                 min(sizes), max(sizes))


def common_subsequence(a: np.ndarray, b: np.ndarray) -> int:
    """Length of the longest common subsequence, with one bit for each word of ``a``."""
    where: dict[int, int] = {}
    for i, word in enumerate(a.tolist()):
        where[word] = where.get(word, 0) | 1 << i
    full = (1 << len(a)) - 1
    row = full
    for word in b.tolist():
        hit = row & where.get(word, 0)
        row = (row + hit | row - hit) & full
    return len(a) - row.bit_count()


def _check(item: np.ndarray, words: np.ndarray) -> float:
    """The share of ``item`` that ``words`` holds in order, or 0 if that isn't enough."""
    held = set(words.tolist())
    if sum(word in held for word in item.tolist()) < PARAPHRASED * len(item):  # no subsequence is longer than what they share
        return 0.0
    share = common_subsequence(item, words) / len(item)
    if share >= COPIED:
        return share
    answer = item[-ANSWER_WORDS:]
    return share if share >= PARAPHRASED and common_subsequence(answer, words) >= 0.8 * len(answer) else 0.0


def search(hashes: np.ndarray, rows: np.ndarray, index: Index) -> dict[int, dict[int, tuple[float, float]]]:
    """Items found in the word hashes of several texts; ``rows`` names each word's text.

    For each text that holds any: by position in the index, the best cosine and share.
    """
    found: dict[int, dict[int, tuple[float, float]]] = {}
    if not len(hashes):
        return found
    # A passage is two blocks of STRIDE words, so each block is added up once for both of its passages.
    place, starts = _blocks(rows, 2)
    known = index.row_of[_features(hashes)]
    blocks = np.full((starts[-1], STRIDE), -1, dtype=np.int32)
    blocks.ravel()[place] = known
    passages = np.delete(np.arange(starts[-1]), starts[1:] - 1)
    text = np.searchsorted(starts, passages, "right") - 1
    first = np.flatnonzero(np.diff(rows, prepend=-1))
    begin, end = first[text], np.append(first[1:], len(rows))[text]
    at = begin + (passages - starts[text]) * STRIDE
    around = index.longest + STRIDE
    before = np.concatenate([[0], np.cumsum(known >= 0)])
    held = before[np.minimum(at + PASSAGE + around, end)] - before[np.maximum(at - around, begin)]
    enough = np.flatnonzero(held >= PARAPHRASED * index.shortest)
    for group in range(0, len(enough), GROUP):
        some = enough[group:group + GROUP]
        needed, both = np.unique([passages[some], passages[some] + 1], return_inverse=True)
        latent = index.basis[blocks[needed]].sum(axis=1)[both].sum(axis=0)
        latent /= np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-9)
        cosine = latent @ index.latent.T
        for k, passage in zip(*np.nonzero(cosine >= COSINE)):
            i, p = int(index.item_of[passage]), some[k]
            near = len(index.words[i]) + STRIDE
            share = _check(index.words[i], hashes[max(begin[p], at[p] - near):min(end[p], at[p] + PASSAGE + near)])
            items = found.setdefault(int(rows[begin[p]]), {}) if share else {}
            if share and (i not in items or (share, cosine[k, passage]) > items[i][::-1]):
                items[i] = float(cosine[k, passage]), share
    return found


def benchmark_matches(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Each document that holds a benchmark item: ``doc_id``, ``item_id``, ``cosine`` and ``overlap``.

    ``overlap`` is the share of the item's words that the document has in order.
    Null and empty texts, in either table, match nothing.  Repeated rows of
    ``docs`` give repeated matches; items with equal texts are all named.
    """
    spark = docs.sparkSession
    frequency = passage_frequency(docs)
    passes = max(1, -(-items.count() // ITEMS_PER_PASS))
    result = None
    for n in range(passes):
        part = items.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == n) if passes > 1 else items
        index = build_index(part, frequency)
        if index is None:
            continue
        matches = docs.select("doc_id", F.explode(_matcher(spark, index)("text")).alias("m")).select("doc_id", "m.*")
        result = matches if result is None else result.union(matches)
    return result if result is not None else spark.createDataFrame(
        [], docs.select("doc_id").schema.add("item_id", "long").add("cosine", "double").add("overlap", "double"))


def _matcher(spark, index: Index):
    sent = spark.sparkContext.broadcast(index)

    @F.arrow_udf("array<struct<item_id:long,cosine:double,overlap:double>>")
    def matches(texts: pa.Array) -> pa.Array:
        out = []
        for part in portions(texts):
            found = search(*word_hashes(part), sent.value)
            out += [[{"item_id": sent.value.ids[i], "cosine": c, "overlap": o} for i, (c, o) in sorted(found.get(row, {}).items())]
                    for row in range(len(part))]
        return pa.array(out, pa.list_(pa.struct(
            [("item_id", pa.int64()), ("cosine", pa.float64()), ("overlap", pa.float64())])))

    return matches
