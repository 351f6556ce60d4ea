"""Language identification: multinomial naive Bayes over hashed character n-grams.

A text's n-grams (one to three characters; everything but letters counts as
one blank) are hashed into buckets.  Training counts buckets per language,
scoring adds up log probabilities in numpy, a batch of texts at a time.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwatch.llm.tables import small_batches, total_vector
from fleetwatch.llm.text import portions

UNDETERMINED = "und"
BUCKET_BITS = 15
#: Bytes of text whose n-grams are held at a time; they take some fifty times as much.
PORTION = 1 << 19
#: More distinct values than this are no list of languages, and would make the model too large to send out.
MAX_LANGUAGES = 512


@dataclass
class LanguageModel:
    languages: list[str]
    log_probability: np.ndarray  # bucket x language
    log_prior: np.ndarray


@cache
def _letters() -> np.ndarray:
    """For each code point, whether it is a letter."""
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), dtype=bool, count=0x110000)


def _ngrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of all n-grams, where each text's begin, and whether a text has a letter.

    A blank stands before each text, and n-grams that only hold blanks go to
    bucket 0, which carries no weight.
    """
    lowered = [" " + t.lower() for t in texts]
    starts = np.concatenate([[0], np.cumsum([len(t) for t in lowered])])
    code = np.frombuffer("".join(lowered).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    letter = _letters()[code]
    code = np.where(letter, code, 0).astype(np.uint32)
    one = code * np.uint32(0x9E3779B1)
    before, before2 = np.zeros_like(code), np.zeros_like(code)
    before[1:], before2[2:] = code[:-1], code[:-2]
    before[starts[:-1]] = before2[starts[:-1]] = 0
    second = starts[:-1] + 1
    before2[second[second < len(code)]] = 0
    two = one ^ before * np.uint32(0x85EBCA77)
    three = two ^ before2 * np.uint32(0xC2B2AE3D)
    grams = np.empty((len(code), 3), dtype=np.uint32)
    for n, values in enumerate((one, two, three)):
        mixed = (values ^ (values >> np.uint32(15))) * np.uint32(0x2C1B3C6D + 2 * n)
        grams[:, n] = np.where(values == 0, 0, 1 + (mixed >> np.uint32(32 - BUCKET_BITS)))
    has_letter = np.add.reduceat(letter, starts[:-1]) > 0 if len(texts) else np.zeros(0, bool)
    return grams, starts, has_letter


def add_counts(total: np.ndarray, texts: pa.Array, languages: list[int]) -> None:
    """Add the n-grams of every text to the row of ``total`` that belongs to its language."""
    rows = iter(languages)
    for part in portions(texts, PORTION):
        grams, starts, _ = _ngrams([t or "" for t in part.to_pylist()])
        for k in range(len(part)):
            total[next(rows)] += np.bincount(grams[starts[k]:starts[k + 1]].ravel(), minlength=total.shape[1])


def train(docs: DataFrame, text: Column, language: Column, sample_rows: int = 20_000) -> LanguageModel:
    """Fit the model on labelled rows: those where ``language`` isn't null.

    Reads about ``sample_rows`` rows of each language, chosen by a hash of the
    text's row id, or all if there are fewer.  A table without labelled rows
    gives a model that answers ``und``.
    """
    rows = docs.select(text.alias("text"), language.alias("language"),
                       F.xxhash64("doc_id", F.lit(11)).alias("draw")).where("language is not null")
    seen = rows.groupBy("language").count().limit(MAX_LANGUAGES + 1).collect()
    if len(seen) > MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} distinct languages")
    counts = {r["language"]: r["count"] for r in seen}
    names, buckets = sorted(counts), (1 << BUCKET_BITS) + 1
    if not names:
        return LanguageModel([], np.zeros((buckets, 0), np.float32), np.zeros(0))
    share = F.create_map(*[F.lit(x) for n in names for x in (n, min(1.0, sample_rows / counts[n]))])
    chosen = rows.where((F.col("draw") / 2.0**64 + 0.5) <= share[F.col("language")]).select("text", "language")
    index = {n: i for i, n in enumerate(names)}

    def count(batches):
        total = np.zeros((len(names), buckets), dtype=np.int64)
        for batch in batches:
            add_counts(total, batch.column(0), [index[label] for label in batch.column(1).to_pylist()])
        yield pa.RecordBatch.from_pydict({"counts": pa.array([total.tobytes()], pa.binary())})

    with small_batches(docs.sparkSession):
        total = total_vector(chosen.mapInArrow(count, "counts binary"), len(names) * buckets)
    smoothed = total.reshape(len(names), buckets).T + 0.5
    log_probability = np.log(smoothed / smoothed.sum(axis=0))
    log_probability[0] = 0
    prior = np.array([counts[n] for n in names], dtype=float)
    return LanguageModel(names, log_probability.astype(np.float32), np.log(prior / prior.sum()))


def predict(model: LanguageModel, texts: list[str]) -> tuple[list[str], np.ndarray]:
    """The most probable language of each text and its probability; ties go to the first in order."""
    if not model.languages or not texts:
        return [UNDETERMINED] * len(texts), np.zeros(len(texts))
    grams, starts, has_letter = _ngrams(texts)
    flat = grams.ravel()
    score = np.empty((len(texts), len(model.languages)))
    for k in range(len(model.languages)):
        column = np.ascontiguousarray(model.log_probability[:, k])
        score[:, k] = np.add.reduceat(column[flat], 3 * starts[:-1], dtype=np.float64)
    score += model.log_prior
    best = score.argmax(axis=1)
    share = 1 / np.exp(score - score.max(axis=1, keepdims=True)).sum(axis=1)
    return ([model.languages[b] if known else UNDETERMINED for b, known in zip(best, has_letter)],
            np.where(has_letter, share, 0.0))


def identify(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) to every row of ``docs``.

    A null text, or one without a letter, is ``und`` with score 0.  Columns of
    these names that the table already has are replaced.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang_pred:string,score:double>")
    def guess(column: pa.Array) -> pa.Array:
        names, scores = [], [np.zeros(0)]
        for part in portions(column, PORTION):
            found, share = predict(sent.value, [t or "" for t in part.to_pylist()])
            names += found
            scores.append(share)
        return pa.StructArray.from_arrays(
            [pa.array(names, pa.string()), pa.array(np.concatenate(scores), pa.float64())], ["lang_pred", "score"])

    guessed = docs.withColumn("_guess", guess(F.col(text)))
    return guessed.withColumns({"lang_pred": F.col("_guess.lang_pred"), "score": F.col("_guess.score")}).drop("_guess")
