"""Runs of repeated words against a plain search through all periods."""

import random

from fleetwatch.llm.periodic_runs import collapse, find_runs, periodic_runs


def plain_runs(words):
    """Every stretch whose smallest period fits into it four times, found by trying all periods at all places."""
    found = set()
    for period in range(1, len(words) // 4 + 1):
        at = period
        while at < len(words):
            first = at
            while at < len(words) and words[at] == words[at - period]:
                at += 1
            start, stretch = first - period, words[first - period:at]
            smaller = any(stretch[p:] == stretch[:-p] for p in range(1, period))
            if len(stretch) >= max(6, 4 * period) and not smaller:
                found.add((start, len(stretch), period))
            at = max(at, first + 1)
    return sorted(found, key=lambda run: (run[0], run[2]))


def repetitive_text(rng):
    """Made-up words, few of them different, with stretches that repeat."""
    letters = rng.choice(["a", "ab", "abc", "abcdefgh"])
    words, size = [], rng.randrange(100)
    while len(words) < size:
        unit = rng.choices(letters, k=rng.randrange(1, 9))
        whole = unit * rng.choice([1, 1, 4, 7])
        words += whole[:rng.randrange(1, len(whole) + 1)]
    return [w.encode() for w in words]


def test_runs_of_random_texts():
    rng = random.Random(5)
    for _ in range(5_000):
        words = repetitive_text(rng)
        runs = find_runs(words)
        assert runs == plain_runs(words), words
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert collapse(words, runs) == b" ".join(w for i, w in enumerate(words) if i not in dropped)


def test_long_texts_take_time_in_proportion():
    assert find_runs([b"a"] * 400_000) == [(0, 400_000, 1)]
    assert find_runs([b"%d" % i for i in range(50_000)] * 5) == [(0, 250_000, 50_000)]
    nested = find_runs(([b"a"] * 999 + [b"b"]) * 200)
    assert nested[:2] == [(0, 999, 1), (0, 200_000, 1000)] and len(nested) == 201


def test_runs_of_a_table(spark, odd_texts):
    rows = [(i % 7, text, "x") for i, text in enumerate(odd_texts)] + [(None, "go home " * 4 + "now", "x")]
    found = periodic_runs(spark.createDataFrame(rows, "doc_id long, text string, runs string")).collect()
    assert [r.doc_id for r in found] == [r[0] for r in rows]
    for row, (_, text, _) in zip(found, rows):
        words = (text or "").encode().split()
        assert [tuple(run) for run in row.runs] == find_runs(words)
    assert [tuple(run) for run in found[-1].runs] == [(0, 8, 2)] and found[-1].collapsed == "go home now"
    assert found[0].collapsed == found[1].collapsed == ""
    assert periodic_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0
