"""Operators on whole texts, each against a plain version on small made-up rows."""

import os
import re
import subprocess
import sys
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fleetwatch.llm import decontaminate, language, mixing, personal_data, quality, simhash, token_counts, token_files
from fleetwatch.llm.tables import BATCH_LIMIT, small_batches
from fleetwatch.llm.text import word_hashes
from fleetwatch.llm.tokens import WordEncoder
from fleetwatch.session import work_path

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string"


def table(spark, texts, **columns):
    """Documents with an extra column whose name operators use themselves."""
    rows = [(i, t, columns.get("lang", {}).get(i), columns.get("source", {}).get(i), None if t is None else len(t), "own")
            for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def test_simhash_and_groups(spark, odd_texts):
    base = " ".join(f"w{i}" for i in range(400))
    texts = [*odd_texts, base, base.replace("w200", "v200"), base.upper()]

    def plain(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = [plain(t) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(group[j] for j in range(len(texts)) if (prints[i] ^ prints[j]).bit_count() <= 2) for i in range(len(texts))]
    rows = simhash.near_duplicates(table(spark, texts)).orderBy("doc_id").collect()
    assert [(r.fingerprint, r.component_id) for r in rows] == [(f"{p:016x}", g) for p, g in zip(prints, group)]
    assert simhash.near_duplicates(table(spark, texts).limit(0)).count() == 0


def test_tiles_lose_no_link():
    rng = np.random.default_rng(0)
    values = np.unique(rng.integers(0, 1 << 14, 4000, dtype=np.uint64) << np.uint64(20))
    a, b = simhash.tile_links(values)
    expected = {(int(x), int(y)) for i, x in enumerate(values)
                for y in values[i + 1:][np.bitwise_count(values[i + 1:] ^ x) <= 2]}
    assert {(min(x, y), max(x, y)) for x, y in zip(a.tolist(), b.tolist())} == expected


def test_language_on_held_out_texts(spark):
    words = {"aa": "kolu maki tesa", "bb": "strof gruntz plimf"}
    texts = [" ".join(np.random.default_rng(i).choice(words["ab"[i % 2] * 2].split(), 12)) for i in range(60)]
    docs = table(spark, [*texts, None, "", "123 !?"], lang={i: "ab"[i % 2] * 2 for i in range(40)})
    model = language.train(docs, F.col("text"), F.col("lang"))
    rows = language.identify(docs, model).orderBy("doc_id").collect()
    assert [r.lang_pred for r in rows] == ["ab"[i % 2] * 2 for i in range(60)] + ["und"] * 3
    assert all(0 <= r.score <= 1 for r in rows)
    unlabelled = language.train(docs.where("lang is null"), F.col("text"), F.col("lang"))
    assert {r.lang_pred for r in language.identify(docs, unlabelled).collect()} == {"und"}


def test_token_files_round_trip(spark, odd_texts, tokenizer_path):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    files = token_files.write_token_files(table(spark, odd_texts).repartition(3), tokenizer_path, work_path(spark, "tokens"))
    start = 0
    for row, text in zip(token_files.read_token_files(spark, files).orderBy("doc_id").collect(), odd_texts, strict=True):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, token_files.END_ID]
        assert np.frombuffer(row.ids, dtype="<u4").tolist() == ids
        assert (row.start, row.n_tokens) == (start, len(ids))
        start += len(ids)


@pytest.mark.parametrize("count", [0, 1, 4, 7])
def test_pack_all_lengths(count):
    ranks = np.array([0, 255, 256, 65535, 65536, 1 << 24, (1 << 32) - 1], dtype=np.uint32)[:count]
    assert token_files.unpack(*token_files.pack(ranks), count).tolist() == ranks.tolist()


def test_edits_count_like_whole_texts(odd_texts, tokenizer_path):
    encoder, rng = WordEncoder(tokenizer_path), np.random.default_rng(4)
    prose = " ".join("".join(rng.choice(list("abcdeé,."), rng.integers(1, 9))) for _ in range(1500))
    for text in [prose, prose, prose, *[t or "" for t in odd_texts]]:
        tree = token_counts.count_trees([text], encoder)[0]
        for _ in range(4):
            places = np.sort(rng.integers(0, len(text) + 1, 8))
            changes = [(int(a), int(b), str(new)) for a, b, new in zip(places[::2], places[1::2], ["", " new word ", "x", "é,"])]
            expected, at = "", 0
            for a, b, new in changes:
                if a >= at:
                    expected, at = expected + text[at:a] + new, b
            expected += text[at:]
            text, _ = token_counts.edit(text, tree, changes, encoder)
            assert text == expected
            assert tree.tokens == len(encoder.tokenizer.encode(text, add_special_tokens=False).ids)


def test_benchmark_items_and_paraphrases(spark, odd_texts):
    rng = np.random.default_rng(8)
    words = ["".join(rng.choice(list("abcdefghij"), 6)) for _ in range(3000)]
    items = [" ".join(rng.choice(words, n)) for n in (15, 30, 60)]
    filler = [" ".join(rng.choice(words, 300)) for _ in range(12)]
    reworded = items[1].split()
    reworded[3] = reworded[9] = reworded[15] = "other"
    docs = [*odd_texts, *filler, f"{filler[0]} {items[0]} {filler[1]}", f"{filler[2]}\n{items[2].upper()}",
            f"{filler[3]} {' '.join(reworded)} {filler[4]}", items[1][:60]]
    benchmark = spark.createDataFrame([*enumerate(items), (9, None), (10, "")], "item_id long, text string")
    found = decontaminate.benchmark_matches(table(spark, docs), benchmark).collect()
    first = len(odd_texts) + len(filler)
    assert sorted((r.doc_id, r.item_id) for r in found) == [(first, 0), (first + 1, 2), (first + 2, 1)]
    assert decontaminate.benchmark_matches(table(spark, docs), benchmark.limit(0)).count() == 0


def test_texts_are_searched_together_as_each_on_its_own(spark, odd_texts):
    rng = np.random.default_rng(4)
    words = ["".join(rng.choice(list("abcdefghij"), 6)) for _ in range(500)]
    items = [" ".join(rng.choice(words, n)) for n in (15, 40, 70)]
    texts = pa.array([*odd_texts, items[0], *[f"{' '.join(rng.choice(words, n))} {items[n % 3]}" for n in range(40)]])
    frequency = decontaminate.passage_frequency(table(spark, texts.to_pylist()))
    blocks = [set(decontaminate._features(hashes[at:at + decontaminate.STRIDE]).tolist())
              for hashes in (word_hashes(texts[i:i + 1])[0] for i in range(len(texts)))
              for at in range(0, len(hashes), decontaminate.STRIDE)]
    assert frequency[-1] == len(blocks) and frequency[:-1].sum() == sum(map(len, blocks))
    index = decontaminate.build_index(spark.createDataFrame([*enumerate(items)], "item_id long, text string"), frequency)
    together = decontaminate.search(*word_hashes(texts), index)
    assert len(together) == 41
    for i in range(len(texts)):
        alone = decontaminate.search(*word_hashes(texts[i:i + 1]), index).get(0, {})
        assert {n: pytest.approx(found, abs=1e-5) for n, found in alone.items()} == together.get(i, {})


def memory_of(work):
    tracemalloc.start()
    work()
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    return peak


def test_large_batches_take_little_memory():
    texts = pa.array(["some words of a text " * 100] * 2_000)  # 4 MB
    assert memory_of(lambda: word_hashes(texts[:500])) < 16 << 20
    total = np.zeros((1, (1 << language.BUCKET_BITS) + 1), np.int64)
    assert memory_of(lambda: language.add_counts(total, texts, [0] * len(texts))) < 64 << 20


def test_python_gets_few_long_texts_at_a_time(spark, tokenizer_path, monkeypatch):
    docs = spark.range(0, 40, 1, 1).select(F.col("id").alias("doc_id"), F.repeat(F.lit("word "), 40_000).alias("text"))  # 8 MB

    @F.arrow_udf("long")
    def held(texts: pa.Array) -> pa.Array:
        return pa.array([texts.nbytes] * len(texts), pa.int64())

    with small_batches(spark, 1 << 20):
        assert docs.agg(F.max(held("text"))).first()[0] < 2 << 20
    assert spark.conf.get(BATCH_LIMIT, None) is None

    limits, stored = [], token_files.stored
    monkeypatch.setattr(token_files, "stored", lambda df, name: limits.append(spark.conf.get(BATCH_LIMIT, None)) or stored(df, name))
    token_files.write_token_files(docs, tokenizer_path, work_path(spark, "tokens"))
    assert limits == [str(4 << 20)]


ON_ONE_CORE = """
import sys
import psutil
from pyspark.sql import functions as F
from fleetwatch.llm import simhash, token_files
from fleetwatch.session import build_session, work_path

spark = build_session("local[1]", shuffle_partitions=2)
docs = spark.range(0, 40, 1, 3).select(F.col("id").alias("doc_id"), F.concat(F.repeat(F.lit("some words "), 50), "id").alias("text"))
simhash.near_duplicates(docs).collect()
token_files.write_token_files(docs, sys.argv[1], work_path(spark, "tokens"))
alive = [p for p in psutil.Process().children(recursive=True) if p.status() != psutil.STATUS_ZOMBIE]
print("workers", sum("pyspark.daemon" in p.cmdline() for p in alive) - 1)
"""


def test_a_core_needs_one_python_worker(tokenizer_path):
    """Each worker keeps a tokenizer and the words that it has met, so a second one for each core takes as much again."""
    done = subprocess.run([sys.executable, "-c", ON_ONE_CORE, tokenizer_path], capture_output=True, text=True, timeout=300,
                          env=os.environ | {"PYTHONPATH": os.pathsep.join(sys.path)})
    assert "workers 1\n" in done.stdout, done.stdout + done.stderr[-2000:]


def test_near_copies_are_tied_by_few_pairs(spark):
    prints = spark.range(64).select(F.expr("shiftleft(1L, cast(id AS int)) AS fingerprint"))
    fingerprints = [r.fingerprint for r in prints.collect()]
    pairs = simhash.links(prints.repartition(1)).collect()
    assert len(pairs) < 64 * 28  # a tile ties each of its fingerprints once
    group = {f: f for f in fingerprints}
    for _ in fingerprints:
        for a, b in pairs:
            group[a] = group[b] = min(group[a], group[b])
    assert set(group.values()) == {min(fingerprints)}


def test_short_benchmark_items_among_rare_words(spark):
    rng = np.random.default_rng(9)
    words = ["".join(rng.choice(list("abcdefghij"), 6)) for _ in range(400)]
    items = [" ".join(rng.choice(words, n, replace=False)) for n in range(8, 16)]
    rare = [" ".join("".join(rng.choice(list("klmnopqrst"), 9)) for _ in range(60)) for _ in range(2 * len(items))]
    docs = [f"{before} {item} {after}" for before, item, after in zip(rare[::2], items, rare[1::2])]
    docs += [" ".join(rng.choice(words, 300)) for _ in range(20)]
    benchmark = spark.createDataFrame([*enumerate(items)], "item_id long, text string")
    found = decontaminate.benchmark_matches(table(spark, docs), benchmark).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(i, i) for i in range(len(items))]


def test_mix_meets_targets(spark, odd_texts):
    texts = [*odd_texts, *["five words in each text"] * 3000]
    source = {i: ["hot", "hot", "hot", "b", "c", None][i % 6] for i in range(len(texts))}
    rows = mixing.mix(table(spark, texts, source=source)).collect()
    assert len(rows) == len(texts)
    assert all(r.size == len(re.findall(r"[^\x20\x09-\x0D]+", texts[r.doc_id] or "")) for r in rows)
    total = {s: (sum(r.size * r.copies for r in rows if r.source == s), next(r.target for r in rows if r.source == s))
             for s in {r.source for r in rows}}
    largest = max(r.size for r in rows)
    assert all(abs(taken - target) <= largest / 2 + 1 for taken, target in total.values())
    assert sum(target for _, target in total.values()) == pytest.approx(sum(r.size for r in rows))
    assert all(r.copies <= 3 for r in rows)
    again = mixing.mix(table(spark, texts, source=source).repartition(5)).collect()
    assert {r.doc_id: r.copies for r in rows} == {r.doc_id: r.copies for r in again}


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


PLAIN = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m, digits: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m, digits: all(int(p) < 256 for p in m.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m, digits: 14 <= len(digits) <= 19 and luhn(digits)),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m, digits: 10 <= len(digits) <= 15),
}


def test_personal_data_spans(spark, odd_texts):
    # Made-up addresses and numbers.
    texts = [*odd_texts, "a@b.c_x@y.z a.b@c.d@e.f", "1.2.3.4.5.6.7.8 1.2.3.400 001.2.3.0255", "+49 30 123456789, 4111 1111 1111 1111-",
             "+49 30 123456789 4111 1111 1111 1111", "é😀 q@b.cd " + "1 " * 9000, "+1 (23) 456-7890.. 4111-1111-1111-1112"]
    rows = personal_data.disclosures(table(spark, texts)).orderBy("doc_id").select(
        personal_data.span_list(F.col("base")).alias("base")).collect()
    for row, text in zip(rows, texts, strict=True):
        spans = sorted((m.start(), rank, kind, m.end()) for rank, (kind, (pattern, valid)) in enumerate(PLAIN.items())
                       for m in re.finditer(pattern, text or "") if valid(m[0], re.sub("[^0-9]", "", m[0])))
        assert row.base == ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in spans)


def test_terms_that_reveal_an_entity(spark):
    # Made-up people: one name always stands with one address.
    texts = [f"note {i} where filler{i} says that Zandorik uses zk@mail.test today number{i}" for i in range(5)]
    texts += [f"common text without anything filler{i} says today note" for i in range(300)] + ["ask Zandorik about it"]
    docs = table(spark, texts)
    clean = {r.doc_id: r.text for r in personal_data.sanitise(docs).collect()}
    assert "Zandorik" not in clean[0] and "[email]" in clean[0] and "says" in clean[0]
    assert clean[305] == "ask  about it" and clean[7] == texts[7]


def test_terms_that_stand_with_several_entities(spark):
    # A made-up person whose name always stands with an address, a phone number and a card number.
    texts = [f"entry {i} says Zandorik has zk@mail.test or +49 30 123456789, pays by 4111 1111 1111 1111 today" for i in range(5)]
    texts += [f"common entry {i} says it has nothing or pays by hand today" for i in range(300)] + ["ask Zandorik about it"]
    clean = {r.doc_id: r.text for r in personal_data.sanitise(table(spark, texts)).collect()}
    assert clean[2] == "entry 2 says  has [email] or [phone], pays by [card] today"
    assert clean[305] == "ask  about it" and clean[7] == texts[7]


def test_copies_do_not_hide_a_revealing_term(spark):
    # A made-up person in four different texts, one of them copied many times.
    texts = [f"note {i} says Zandorik uses zk@mail.test today" for i in [0] * 60 + [1, 2, 3]]
    texts += [f"common note {i} says nobody uses it today" for i in range(300)]
    clean = {r.doc_id: r.text for r in personal_data.sanitise(table(spark, texts)).collect()}
    assert {clean[i] for i in range(63)} == {f"note {i} says  uses [email] today" for i in range(4)}
    assert clean[70] == texts[70]


def test_short_names_reveal_an_entity(spark):
    # Made-up people with short names.
    texts = [f"note {i} says {name} uses {address} today" for i in range(5)
             for name, address in (("Kim", "kk@mail.test"), ("王芳", "wf@mail.test"))]
    texts += [f"common note {i} says nobody uses it today" for i in range(300)]
    clean = {r.doc_id: r.text for r in personal_data.sanitise(table(spark, texts)).collect()}
    assert [clean[i] for i in range(10)] == [f"note {i // 2} says  uses [email] today" for i in range(10)]
    assert clean[70] == texts[70]


def test_quality_on_unseen_documents(spark, odd_texts):
    rng = np.random.default_rng(6)
    good = [" ".join(rng.choice(["the", "river", "runs", "past", "a", "mill"], 40)) for _ in range(150)]
    bad = ["$$$ ".join(rng.choice(["BUY", "NOW", "###", "%%%"], 40)) for _ in range(150)]
    texts = [*good, *bad, *odd_texts]
    docs = table(spark, texts)
    labels = spark.createDataFrame([(i, int(i < 150)) for i in range(0, 300, 2)] + [(1, 7)], "doc_id long, quality int")
    rows = quality.score(docs, quality.train(docs, labels)).orderBy("doc_id").collect()
    right = [(r.quality_score >= 0.5) == (i < 150) for i, r in enumerate(rows[:300]) if i % 2]
    assert sum(right) / len(right) > 0.95
    assert rows[300].quality_score == rows[301].quality_score == 0.0
    assert quality.content_features(pa.array([], pa.string())).shape[0] == 0


def test_every_unlabelled_document_teaches(spark):
    # Made-up documents: the ten of source "small" have no label, and only their source and words tell that they are bad.
    good, bad = "the river runs past a mill " * 8, "$$$ BUY NOW ### %%% " * 8
    texts = [*[good, bad] * 300, *[bad] * 10]
    sources = {i: "small" if i >= 600 else "ab"[i % 2] for i in range(len(texts))}
    docs = table(spark, texts, source=sources).withColumn("quality", F.lit("own"))
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(400)], "doc_id long, quality int")
    model = quality.train(docs, labels, rounds=1)
    small = docs.where("doc_id >= 600")
    without = quality.train(docs.where("doc_id < 600"), labels, rounds=1)
    assert small.count() == 10 and not np.allclose(model.metadata, without.metadata)
    scores = [r.quality_score for r in quality.score(docs, model).orderBy("doc_id").collect()]
    assert all((score >= 0.5) == (text == good) for text, score in zip(texts, scores))


def test_long_texts_and_rows_without_an_id(spark):
    # Made-up addresses; the long text holds very many numbers, none of them a card.
    numbers = " ".join(str(i % 1000) for i in range(100_000))
    rows = [(None, f"{numbers} a.b@c.example {'x' * 9000} 10.1.2.3"), (None, "mail bob@x.example now"), (1, "no data")]
    clean = {r.text for r in personal_data.sanitise(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert clean == {f"{numbers} [email] {'x' * 9000} [ip]", "mail [email] now", "no data"}


def test_missing_edits_beside_others(spark, tokenizer_path):
    schema = "doc_id long, text string, edits array<struct<start: int, end: int, new: string>>"
    docs = spark.createDataFrame([(1, "one two", None), (2, "one two", [(0, 3, "three")]), (3, None, []), (4, None, None)], schema)
    counted = token_counts.with_counts(docs.coalesce(1), tokenizer_path)
    after = {r.doc_id: r.text for r in token_counts.recount(counted, F.col("edits"), tokenizer_path).collect()}
    assert after == {1: "one two", 2: "three two", 3: None, 4: None}
