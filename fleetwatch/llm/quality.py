"""Document quality by co-training: two views of a document teach each other.

One classifier sees the text's content, the other only the page's metadata.
Both learn from labelled rows.  Then, round after round, each labels all other
documents, and those it is sure of teach the other one.  Tasks add up what a
round teaches, so every document takes part and none leaves its task.  At the end both
are calibrated on labelled rows kept aside, combined, and score all documents.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwatch.llm.tables import stored, total_vector
from fleetwatch.llm.text import slices, word_hashes

WORD_BUCKETS = 256
SOURCE_BUCKETS, LANGUAGE_BUCKETS, SIZE_BUCKETS = 64, 16, 32
#: A view passes on labels that it gives at least this probability.
SURE = 0.98
METADATA = ("source", "lang", "n_chars")
#: Weight of a view's squared coefficients, and of its constant's.
PENALTY, CONSTANT_PENALTY = 0.3, 1e-3
#: Steps in which tasks count their sums, so that these don't depend on the order of adding them.
_UNIT = 2.0**-20


@dataclass
class QualityModel:
    content: np.ndarray
    metadata: np.ndarray
    combined: np.ndarray


def content_features(texts: pa.Array) -> np.ndarray:
    """Shares of byte values and of hashed words in each text, as square roots; a null or empty text is all 0."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    sizes = pc.binary_length(texts).to_numpy()
    out = np.zeros((len(texts), 256 + WORD_BUCKETS), dtype=np.float32)
    for part in slices(sizes.tolist()):
        some, count = texts[part.start:part.stop], part.stop - part.start
        rows = np.repeat(np.arange(count), sizes[part])
        offsets = np.frombuffer(some.buffers()[1], dtype=np.int64)[some.offset:some.offset + count + 1]
        data = np.frombuffer(some.buffers()[2] or b"", dtype=np.uint8)[offsets[0]:offsets[-1]]
        out[part, :256] = np.bincount(rows * 256 + data, minlength=count * 256).reshape(count, 256)
        hashes, rows = word_hashes(some)
        bucket = (hashes >> np.uint64(40)).astype(np.int64) % WORD_BUCKETS
        out[part, 256:] = np.bincount(rows * WORD_BUCKETS + bucket, minlength=count * WORD_BUCKETS).reshape(count, -1)
    for view in (out[:, :256], out[:, 256:]):
        view /= np.maximum(view.sum(axis=1, keepdims=True), 1)
    return np.sqrt(out)


def metadata_features(buckets: np.ndarray) -> np.ndarray:
    """One column for each value of the three metadata buckets."""
    sizes = np.array([SOURCE_BUCKETS, LANGUAGE_BUCKETS, SIZE_BUCKETS])
    out = np.zeros((len(buckets), sizes.sum()), dtype=np.float32)
    out[np.arange(len(buckets))[:, None], buckets + np.cumsum(sizes) - sizes] = 1
    return out


def _buckets():
    """Source, language and length of a page as small numbers. Null values have hashes of their own."""
    def hashed(name: str, count: int):
        return F.pmod(F.xxhash64(F.coalesce(name, F.lit("\0"))), F.lit(count)).cast("int")
    size = F.least(F.log2(F.greatest(F.coalesce("n_chars", F.lit(0)), F.lit(0)) + 1), F.lit(SIZE_BUCKETS - 1)).cast("int")
    return F.array(hashed("source", SOURCE_BUCKETS), hashed("lang", LANGUAGE_BUCKETS), size)


def _with_one(x: np.ndarray) -> np.ndarray:
    return np.column_stack([x, np.ones(len(x), dtype=np.float32)]).astype(np.float64)


def _slopes(weights: np.ndarray, x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and second derivatives of the log likelihood of labels ``y``, summed over the rows of ``x``."""
    x = _with_one(x)
    p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
    return x.T @ (y - p), (x * (p * (1 - p) + 1e-6)[:, None]).T @ x


def _newton_step(weights: np.ndarray, first: np.ndarray, second: np.ndarray, penalty: float) -> np.ndarray:
    ridge = np.append(np.full(len(weights) - 1, penalty), CONSTANT_PENALTY)
    return np.linalg.solve(second + np.diag(ridge), first - ridge * weights)


def fit(x: np.ndarray, y: np.ndarray, penalty: float = PENALTY) -> np.ndarray:
    """Logistic regression by Newton steps; the last weight is the constant."""
    weights = np.zeros(x.shape[1] + 1)
    for _ in range(12):
        step = _newton_step(weights, *_slopes(weights, x, y), penalty)
        weights += step
        if np.abs(step).max() < 1e-5:
            break
    return weights


def logit(weights: np.ndarray, x: np.ndarray) -> np.ndarray:
    return np.clip(x @ weights[:-1] + weights[-1], -30, 30)


def _views(content: list[bytes], page: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Both views of rows that ``_features`` gave."""
    rows = np.frombuffer(b"".join(content), dtype=np.float16).reshape(len(content), 256 + WORD_BUCKETS)
    return rows.astype(np.float32), metadata_features(page.reshape(-1, 3))


def _features(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``page`` and ``content`` of every row: what the two views see of it."""
    @F.arrow_udf("binary")
    def content(texts: pa.Array) -> pa.Array:
        return pa.array([row.astype(np.float16).tobytes() for row in content_features(texts)], pa.binary())

    return docs.select("doc_id", _buckets().alias("page"), content("text").alias("content"))


def _lessons(rows: DataFrame, models: list[np.ndarray], calibration: list[np.ndarray]) -> list[tuple[int, np.ndarray, np.ndarray]]:
    """What each view learns from the rows that the other one is sure of: their number, and their sums of ``_slopes``."""
    sent = rows.sparkSession.sparkContext.broadcast((models, calibration))
    sizes = [len(m) for m in models]

    def teach(batches):
        models, calibration = sent.value
        sums = [[np.zeros(1), np.zeros(n), np.zeros((n, n))] for n in sizes]
        for batch in batches:
            pages = batch.column(0).flatten().to_numpy().astype(np.int64)
            views = _views(batch.column(1).to_pylist(), pages)
            for view, (other, scale, seen) in enumerate(list(zip(models, calibration, views))[::-1]):
                p = 1 / (1 + np.exp(-logit(scale, logit(other, seen)[:, None])))
                sure = (p >= SURE) | (p <= 1 - SURE)
                first, second = _slopes(models[view], views[view][sure], p[sure] > 0.5)
                for total, new in zip(sums[view], (sure.sum(), first, second)):
                    total += new
        flat = np.concatenate([part.ravel() for view in sums for part in view])
        yield pa.RecordBatch.from_arrays([pa.array([np.round(flat / _UNIT).astype(np.int64).tobytes()], pa.binary())], ["sums"])

    total = total_vector(rows.select("page", "content").mapInArrow(teach, "sums binary"), sum(1 + n + n * n for n in sizes)) * _UNIT
    lessons = []
    for n in sizes:
        count, first, second, total = np.split(total, np.cumsum([1, n, n * n]))
        lessons.append((int(count[0]), first, second.reshape(n, n)))
    return lessons


def train(docs: DataFrame, labels: DataFrame, sample_rows: int = 8000, rounds: int = 5) -> QualityModel:
    """Learn from about ``sample_rows`` labelled documents, drawn by a hash of ``doc_id``, and from all without a label.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1; other values count as no
    label).  Every fourth labelled row of the sample is kept aside for
    calibration.  Without both labels there is nothing to learn, and every
    score is the share of 1.  In each round, what a view is taught by the other one
    weighs no more than the labels themselves, however many documents there are.
    """
    given = labels.where("quality in (0, 1)").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    rows = stored(_features(docs).join(given, "doc_id", "left"), "quality-features")
    known, unknown = rows.where("quality is not null"), rows.where("quality is null")
    limit = min(1.0, sample_rows / max(1, known.count()))
    drawn = known.withColumn("draw", F.xxhash64("doc_id", F.lit(5))).where(F.col("draw") / 2.0**64 + 0.5 <= limit)
    sample = sorted(drawn.dropDuplicates(["doc_id"]).collect(), key=lambda r: r["draw"])
    views = _views([r["content"] for r in sample], np.array([r["page"] for r in sample], dtype=np.int64))
    labels = np.array([r["quality"] for r in sample], dtype=np.int64)
    aside, taught = np.arange(len(labels))[::4], np.delete(np.arange(len(labels)), np.s_[::4])
    if len(set(labels[aside])) < 2 or len(set(labels[taught])) < 2:
        share = np.clip(labels.mean() if len(labels) else 0.5, 0.01, 0.99)
        return QualityModel(*[np.zeros(v.shape[1] + 1) for v in views], np.array([0, 0, np.log(share / (1 - share))]))
    models = [fit(v[taught], labels[taught]) for v in views]
    for _ in range(rounds):
        calibration = [fit(logit(m, v[aside])[:, None], labels[aside], 0.01) for m, v in zip(models, views)]
        for i, (count, first, second) in enumerate(_lessons(unknown, models, calibration)):
            weight = min(1.0, len(taught) / max(1, count))
            own_first, own_second = _slopes(models[i], views[i][taught], labels[taught])
            models[i] = models[i] + _newton_step(models[i], own_first + weight * first, own_second + weight * second, PENALTY)
    both = np.column_stack([logit(m, v[aside]) for m, v in zip(models, views)])
    return QualityModel(*models, fit(both, labels[aside], 0.01))


def score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``quality_score``, the probability of good quality, to every row. Null and empty texts score 0."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def rate(texts: pa.Array, pages: pa.Array) -> pa.Array:
        m = sent.value
        page = pages.flatten().to_numpy().reshape(-1, 3).astype(np.int64)
        views = np.column_stack([logit(m.content, content_features(texts)), logit(m.metadata, metadata_features(page))])
        return pa.array(1 / (1 + np.exp(-logit(m.combined, views))))

    return docs.withColumn("quality_score", F.when(F.length("text") > 0, rate("text", _buckets())).otherwise(0.0))
