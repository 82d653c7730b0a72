"""Overlapping documents against a comparison of every pair."""

from __future__ import annotations

import random

import numpy as np
import pytest

from textloom.llm import set_join


def plain_set(text):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\x0b\x0c\r":
        words = words.replace(c, " ")
    words = [w for w in words.split(" ") if w]
    return {tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))} if words else set()


def plain_components(rows, percent):
    sets, group = [plain_set(t) for _, t in rows], list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if group[i] != group[j] and sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = {}
    for g, (d, _) in zip(group, rows):
        least[g] = min((x for x in (least.get(g), d) if x is not None), default=None)
    return sorted(((d, len(s), least[g]) for (d, _), s, g in zip(rows, sets, group)), key=str)


@pytest.fixture(scope="module")
def copies():
    """Made-up near copies of every size, a passage in many texts, and odd rows."""
    rng = random.Random(11)
    rows, shared = [], [f"common{i}" for i in range(30)]
    for size in [3, 5, 9, 10, 11, 12, 13, 19, 20, 21, 22, 23, 30, 39, 41, 44, 45, 60, 150, 400]:
        for _ in range(3):
            words = [f"w{rng.randrange(5000)}" for _ in range(size)] + (shared if size >= 60 else [])
            for copy in range(8):
                changed = list(words)
                for _ in range(rng.randrange(1 + size // 25) if size > 25 else 0):
                    changed[rng.randrange(size)] = f"x{rng.randrange(99)}"
                if copy % 3:
                    changed = changed[copy % 3 :]
                rows.append((5000 - len(rows), " ".join(changed)))
    rows += [(6000, None), (6001, ""), (6002, " \n"), (6003, "one two"), (6004, "ONE\ttwo"), (6004, "ONE\ttwo"), (6005, "one"), (None, "one two"), (None, "alone here now"), (None, "")]
    return [*rows, (6006, "long " * 70_000), (6007, "long long long")]


@pytest.mark.parametrize(("percent", "boundary", "cell"), [(90, None, None), (90, 0, 5), (90, 40, None), (80, None, 5)])
def test_groups_equal_all_pairs_comparison(spark, documents, copies, monkeypatch, percent, boundary, cell):
    if boundary is not None:
        monkeypatch.setattr(set_join, "light_boundary", lambda *_: boundary)
    if cell:  # several tiles for each crowded list and each large group
        monkeypatch.setattr(set_join, "CELL_ROWS", cell)
        monkeypatch.setattr(set_join, "CELL_SHINGLES", 300)
        monkeypatch.setattr(set_join, "LONG_SET", 50)
    got = set_join.overlapping_documents(documents(copies), percent=percent).collect()
    assert sorted(map(tuple, got), key=str) == plain_components(copies, percent)


def test_empty_table(documents):
    assert set_join.overlapping_documents(documents([])).count() == 0


def test_sketches_never_differ_more_than_the_sets():
    rng = np.random.default_rng(4)
    for size in (10, 300, 5000):
        a, b = (np.unique(rng.integers(0, 2 * size, size).astype(np.uint64)) for _ in range(2))
        bits = np.frombuffer(set_join.sketch(a), np.uint8) ^ np.frombuffer(set_join.sketch(b), np.uint8)
        assert np.bitwise_count(bits).sum() <= len(np.setxor1d(a, b))


def test_boundary_follows_the_sizes():
    assert set_join.light_boundary({15: 1000}) >= 15
    assert set_join.light_boundary({40: 1000}) < 40
