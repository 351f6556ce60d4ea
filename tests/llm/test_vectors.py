"""Vector codes and near-duplicate vectors against versions that compare everything."""

import hashlib

import numpy as np
import pytest

from fleetwatch.llm import near_vectors, vector_codes

ODD = [(9000, None, 1), (9001, [0.0] * 16, 1), (9002, [float("nan")] * 16, 1), (9003, [None] * 16, 1), (9004, [1.0], 1),
       (9005, [], 1), (9006, [float("inf")] * 16, None)]


@pytest.fixture(scope="module")
def rows():
    """Made-up vectors: a third are equal, and a fifth are near copies of one of them."""
    rng = np.random.default_rng(4)
    x = rng.standard_normal((1500, 16))
    x[100:600] = x[100]
    x[600:900] = x[600] + 0.02 * rng.standard_normal((300, 16))
    x[900:902] = x[600] * np.array([[3.0], [1e-30]])
    labels = [None if i % 50 == 0 else int(i % 3 == 0) for i in range(len(x))]
    return [(i, v, k) for i, (v, k) in enumerate(zip(x.astype(np.float32).tolist(), labels))]


def test_near_duplicates_against_all_pairs(spark, rows, monkeypatch):
    monkeypatch.setattr(near_vectors, "BLOCK", 100)  # so that lists are cut
    schema = "vec_id long, embedding array<float>, label int"
    found = near_vectors.near_duplicates(spark.createDataFrame(rows + ODD, schema), "label").collect()
    assert len(found) == len(rows) + len(ODD)
    x = np.array([r[1] for r in rows], dtype=float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    labels = np.array([-1 if r[2] is None else r[2] for r in rows])
    linked = (x @ x.T >= 0.98) & (labels[:, None] == labels) & (labels >= 0)
    np.fill_diagonal(linked, False)
    least = np.arange(len(x))
    while True:
        lower = np.minimum(least, np.where(linked, least, len(x)).min(axis=1))
        if (lower == least).all():
            break
        least = lower
    expected = {i: (n, c) for i, (n, c) in enumerate(zip(linked.sum(axis=1).tolist(), least.tolist()))}
    expected |= {r[0]: (0, r[0]) for r in ODD}
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == expected


def test_near_duplicates_of_odd_tables(spark):
    schema = "vec_id long, embedding array<float>, label string, group string"
    vector = [1.0, 2.0]
    table = [(7, vector, "a", "x"), (7, vector, "a", "y"), (None, vector, "a", None), (3, vector, "b", "x"), (2, vector, None, "x")]
    found = near_vectors.near_duplicates(spark.createDataFrame(table, schema), "label").collect()
    assert sorted(map(tuple, found), key=str) == sorted(
        [(7, 2, 7), (7, 2, 7), (None, 2, 7), (3, 0, 3), (2, 0, 2)], key=str)
    assert near_vectors.near_duplicates(spark.createDataFrame([], schema), "label").count() == 0
    assert near_vectors.near_duplicates(spark.createDataFrame(ODD, "vec_id long, embedding array<float>, label int"), "label").count() == 7


def test_codes_against_all_entries(spark, rows):
    table = spark.createDataFrame(rows + ODD, "vec_id long, embedding array<float>, code int")
    vectors = vector_codes.usable(table)
    books = vector_codes.train(vectors, parts=4, entries=20)
    found = vector_codes.encode(vectors, books)
    steps = np.floor(256 * np.array([*(r[1] for r in rows), [0.0] * 16])).astype(int)
    parts = steps.reshape(len(steps), 4, 4)
    expected = parts[:20].transpose(1, 0, 2).copy()

    def nearest():
        return ((parts[:, :, None] - expected[None]) ** 2).sum(axis=3)

    for _ in range(2):
        codes = nearest().argmin(axis=2)
        for p in range(4):
            for entry in set(codes[:, p].tolist()):
                mine = parts[codes[:, p] == entry, p]
                expected[p, entry] = mine.sum(axis=0) // len(mine)
    assert (books == expected).all()
    assert vector_codes.digest(books) == hashlib.sha256(",".join(str(v) for v in expected.ravel()).encode()).hexdigest()
    distances, ids = nearest(), [*(r[0] for r in rows), 9001]
    got = {r.vec_id: (r.code, r.code_error) for r in found.collect()}
    assert got == {i: (bytes(d.argmin(axis=1).tolist()), int(d.min(axis=1).sum())) for i, d in zip(ids, distances)}
    near = found.where("vec_id < 20").select("vec_id", vector_codes.decode("code", books).alias("near")).collect()
    assert all(len(r.near) == 16 for r in near)


def test_codes_of_few_or_no_vectors(spark):
    schema = "vec_id long, embedding array<double>"
    for table in ([], ODD[:1], [(1, [0.5] * 16), (1, [0.5] * 16), (None, [0.25] * 16)]):
        vectors = vector_codes.usable(spark.createDataFrame([r[:2] for r in table], schema))
        books = vector_codes.train(vectors)
        assert sorted(r.code_error for r in vector_codes.encode(vectors, books).collect()) == [0] * (len(table) if len(table) > 1 else 0)
    assert books.shape == (16, 3, 1)
