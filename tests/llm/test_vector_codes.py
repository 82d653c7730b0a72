"""Vector codes against plain k-means that compares every part with every entry."""

from __future__ import annotations

import math

import numpy as np
import pytest

from textloom.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, code string, row int"


def plain_codes(vectors, entries=256, rounds=4):
    """``vectors`` are (id, components) in order of id; plain loops over Python's unbounded integers."""
    whole = [[math.floor(1024 * float(np.float32(c))) for c in v] for _, v in vectors]
    w = len(whole[0]) // 4
    cut = [[v[p * w : p * w + w] for p in range(4)] for v in whole]
    books = [[v[p] for v in cut[:entries]] for p in range(4)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, e)), i) for i, e in enumerate(book))

    for _ in range(rounds):
        for p in range(4):
            groups = {}
            for v in cut:
                groups.setdefault(nearest(v[p], books[p])[1], []).append(v[p])
            for i, g in groups.items():
                books[p][i] = [sum(c) // len(g) for c in zip(*g)]
    found = [[nearest(v[p], books[p]) for p in range(4)] for v in cut]
    return [(k, bytes(i for _, i in f).hex(), sum(d for d, _ in f)) for (k, _), f in zip(vectors, found)], books


@pytest.mark.parametrize(("n", "size", "entries"), [(400, 16, 20), (300, 8, 256), (9, 4, 256), (120, 4, 1)])
def test_codes_equal_plain_kmeans(spark, n, size, entries):
    rng = np.random.default_rng(n)
    centres = rng.normal(size=(12, size))
    rows = [(i, (centres[i % 12] + rng.normal(size=size) * 0.2 * (i % 5)).astype(np.float32).tolist()) for i in range(n)]
    rows[5] = (5, rows[2][1])  # ties between equal entries
    order = rng.permutation(n)
    df = spark.createDataFrame([(*rows[i], None, "x", 1) for i in order], SCHEMA).repartition(3)
    codes, books = vector_codes.quantize(df, entries=entries)
    want, want_books = plain_codes(rows, entries)
    assert books.tolist() == want_books
    assert sorted((r.row.vec_id, bytes(r.code).hex(), r.error) for r in codes.collect()) == want


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, None), (2, [1.0, None]), (3, [nan]), (4, [inf, 1.0]), (5, []), (6, [1.0, 2.0, 3.0, 4.0, 5.0]), (6, [1.0, 2.0, 3.0, 4.0, 5.0]), (None, [1e30, -1e30])]
    df = spark.createDataFrame([(*r, 0, "x", 1) for r in rows], SCHEMA)
    codes, books = vector_codes.quantize(df)
    got = sorted(((r.row.vec_id, r.row.code, r.row.label, r.error) for r in codes.collect()), key=str)
    assert got == [(5, "x", 0, 0), (6, "x", 0, 0), (6, "x", 0, 0), (None, "x", 0, 0)]
    assert books.shape == (4, 4, 2) and books[0, 3].tolist() == [1 << 25, -1 << 25]
    assert vector_codes.quantize(df.limit(0))[0].count() == 0


def test_bounds_never_exceed_the_distance():
    x = np.abs(np.random.default_rng(1).normal(size=1000)) * 10.0 ** np.arange(1000).clip(0, 9)
    half = vector_codes.round_down(x)
    assert (half.astype(float) <= x).all() and np.isfinite(half).all()


def test_number_of_bounds_follows_need():
    assert vector_codes.fitting_bounds({0: 1000}, 16, 256) == 1
    assert vector_codes.fitting_bounds({0: 900, 5: 100}, 16, 256) == 5
    assert vector_codes.fitting_bounds({}, 16, 256) == 1


def test_whole_table(spark, sf001):
    rows = vector_codes.vector_codes(spark, sf001).collect()
    from textloom.session import table

    given = table(spark, sf001, "embeddings").orderBy("vec_id").collect()
    want, _ = plain_codes([(r.vec_id, r.embedding) for r in given])
    label = {r.vec_id: r.label for r in given}
    total = {}
    for i, _, e in want:
        total[label[i]] = total.get(label[i], 0) + e
    assert sorted((r.vec_id, r.code, r.error, r.label_error) for r in rows) == [(*w, total[label[w[0]]]) for w in want]
