"""SimHash groups against a plain implementation that compares every pair."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from pyspark.sql import functions as F

from textloom.llm import simhash


def plain_fingerprint(text: str | None) -> int:
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\x0b\x0c\r":
        words = words.replace(c, " ")
    words = [w for w in words.split(" ") if w]
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(ids, fps, radius=4):
    group = list(range(len(ids)))
    for i in range(len(ids)):
        for j in range(i):
            if (fps[i] ^ fps[j]).bit_count() <= radius and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = {}
    for g, d in zip(group, ids):
        least[g] = min((x for x in (least.get(g), d) if x is not None), default=None)
    return [least[g] for g in group]


@settings(max_examples=200, deadline=None)
@given(st.text(alphabet="aBÄß \t\n\x0b\x1c  é", max_size=60))
def test_fingerprint_equals_plain_version(text):
    assert simhash.fingerprint(text.encode()) == plain_fingerprint(text)


@pytest.mark.parametrize("radius", [0, 1, 3, 4, 7])
def test_bit_sliced_distances_find_all_close_pairs(radius):
    rng = np.random.default_rng(radius)
    base = rng.integers(0, 1 << 63, 40, np.uint64)
    flips = [sum(1 << int(b) for b in rng.choice(64, k, replace=False)) for k in rng.integers(0, 9, 260)]
    fps = np.array([int(base[i % 40]) ^ f for i, f in enumerate(flips)], np.uint64)
    n = len(fps)
    label = simhash.linked(fps, np.arange(n) + 1, np.full(n, n), radius)
    assert label.tolist() == plain_components(list(range(n)), [int(f) for f in fps], radius)


def test_groups_equal_all_pairs_comparison(spark, documents, monkeypatch):
    monkeypatch.setattr(simhash, "CELL_ROWS", 3)  # several tiles for each crowded bucket
    rng = random.Random(5)
    rows = []
    for group in range(12):
        words = [f"w{rng.randrange(900)}" for _ in range(150)]
        for _ in range(9):
            copy = list(words)
            for _ in range(rng.randrange(3)):
                copy[rng.randrange(150)] = "changed"
            rows.append((1000 - len(rows), " ".join(copy)))
    rows += [(2000, None), (2001, ""), (2002, " \n"), (2003, "one two"), (2004, "ONE  two"), (2004, "ONE  two"), (None, "one two"), (None, "alone " * 9)]
    rows += [(2005, "long " * 70000)]
    got = simhash.near_duplicates(documents(rows).withColumn("fp", F.lit("clash")), keep=["doc_id", "text"]).drop("group").collect()
    fps = [plain_fingerprint(t) for _, t in rows]
    want = zip([d for d, _ in rows], [t for _, t in rows], [f"{f:016x}" for f in fps], plain_components([d for d, _ in rows], fps))
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)


def test_empty_table(documents):
    assert simhash.near_duplicates(documents([])).count() == 0
