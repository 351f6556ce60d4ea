"""Connected components against a plain search."""

import random

from fleetwatch.operators.graph import components


def plain_components(pairs):
    near = {}
    for a, b in pairs:
        if a is not None and b is not None and a != b:
            near.setdefault(a, set()).add(b)
            near.setdefault(b, set()).add(a)
    found = {}
    for start in sorted(near):
        ahead = [start] if start not in found else []
        while ahead:
            node = ahead.pop()
            if node not in found:
                found[node] = start
                ahead += near[node]
    return found


def graph(spark, pairs, parts=7):
    table = spark.createDataFrame(pairs, "a long, b long").repartition(parts)
    return {r.node: r.component for r in components(table).collect()}


def test_chains_stars_and_repeated_pairs(spark):
    rng = random.Random(1)
    chain = [(i, i + 2) for i in range(0, 9_998)] + [(9_998, 9_999)]  # up the even numbers and down the odd ones
    star = [(20_000 + i, 15_000) for i in range(3_000)] + [(15_000, 14_000)]
    loose = [(rng.randrange(30_000, 33_000), rng.randrange(30_000, 33_000)) for _ in range(2_000)]
    odd = [(5, 5), (-7, 2**62), (2**62, -7), (-7, 2**62), (None, 3), (1, None)]
    pairs = chain + star + loose + odd
    rng.shuffle(pairs)
    assert graph(spark, pairs) == plain_components(pairs)


def test_no_pairs(spark):
    assert graph(spark, []) == {}
    assert graph(spark, [(4, 4)]) == {}
