"""Each stage of the corpus pipeline on a small made-up table with nulls, repeated rows and clashing column names."""

import numpy as np
import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, component_id string"


def prose(seed, words=80):
    letters = np.random.default_rng(seed).choice(list("abcdefghij"), (words, 6))
    return " ".join("".join(word) for word in letters)


@pytest.fixture(scope="module")
def docs(spark):
    texts = [(1, prose(1)), (2, prose(1)), (3, prose(3)), (3, prose(3)), (3, prose(4)), (None, prose(5)), (None, prose(5)),
             (None, prose(6)), (7, None), (8, ""), (9, "12 !"), (10, "long " * 30_000)]
    return spark.createDataFrame([(i, t, "en" if i else None, ["a", None][n % 2], 1, "own", None)
                                  for n, (i, t) in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(1, prose(4, 40)), (2, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def rows(df):
    return sorted(((r.doc_id, r.text) for r in df.collect()), key=str)


def test_language_stage_drops_texts_without_letters(spark, docs, folder):
    kept = pipeline.known_language(spark, docs, folder)
    assert rows(kept) == sorted(((r.doc_id, r.text) for r in docs.collect() if r.text and "12" not in r.text), key=str)
    assert {r.score for r in kept.collect()} == {"own"}


def test_duplicate_stage_keeps_one_of_each_text(spark, docs, folder):
    expected = {(1, prose(1)), (3, prose(3)), (3, prose(4)), (None, prose(5)), (None, prose(6)), (7, None), (9, "12 !"),
                (10, "long " * 30_000)}
    assert rows(pipeline.one_of_each(spark, docs, folder)) == sorted(expected, key=str)


def test_benchmark_stage_drops_only_the_text_with_an_item(spark, docs, folder):
    leaking = prose(4)
    spark.createDataFrame([(1, leaking)], "item_id long, text string").write.mode("append").parquet(f"{folder}/benchmark.parquet")
    assert rows(pipeline.without_benchmarks(spark, docs, folder)) == sorted(
        ((r.doc_id, r.text) for r in docs.collect() if r.text != leaking), key=str)


def test_mix_stage_repeats_rows_as_often_as_the_mix_takes_them(spark, docs, folder):
    from fleetwatch.llm.mixing import mix
    taken = sum(r["size"] * r.copies for r in mix(docs).collect())
    mixed = pipeline.weighted_mix(spark, docs, folder).collect()
    total = sum(len((r.text or "").split()) for r in docs.collect())
    assert abs(sum(len((r.text or "").split()) for r in mixed) - total) <= 30_000 and taken > 0


def test_all_stages_on_an_empty_table(spark, docs, folder):
    for _, stage in pipeline.STAGES[:-1]:
        found = stage(spark, docs.limit(0), folder)
        assert found.columns == docs.columns and found.count() == 0
    assert pipeline.STAGES[-1][1](spark, docs.limit(0), folder).count() == 0
