"""Operators that compare or combine rows."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from textloom.llm import chat, mixing, selection, substring_dedup, url_filter


def prose(rng, n):
    return " ".join("".join(rng.choice("abcdefghijk") for _ in range(rng.randrange(2, 9))) for _ in range(n))


def test_repeated_passages_are_cut_once(documents):
    rng = random.Random(6)
    passage, short = prose(rng, 90), prose(rng, 12)
    own = [prose(rng, 70) for _ in range(6)]
    rows = [(i, f"{own[i]} {passage} {own[i][:50]}") for i in range(4)]
    rows += [(4, f"{own[4]} {short}"), (5, f"{short} {own[5]}"), (6, None), (7, ""), (7, ""), (None, " "), (8, passage)]
    docs = documents(rows).withColumn("cuts", F.lit("clash"))
    found = substring_dedup.repeated_passages(docs).collect()
    assert {(r.doc, r.kept_in) for r in found} == {(1, 0), (2, 0), (3, 0), (8, 0)}
    assert all(r.words >= 60 for r in found)
    left = {r.doc_id: r.text for r in substring_dedup.without_repeats(docs).collect()}
    assert left[0] == rows[0][1] and left[4] == rows[4][1] and left[5] == rows[5][1]
    for i in (1, 2, 3):
        assert left[i].startswith(own[i][:300]) and len(left[i]) < len(rows[i][1]) - len(passage) * 0.7
    assert substring_dedup.without_repeats(docs).columns == docs.columns
    assert substring_dedup.repeated_passages(docs.limit(0)).count() == 0


def test_passages_of_documents_without_an_id_of_their_own(documents):
    rng = random.Random(10)
    unnamed, same = prose(rng, 90), prose(rng, 90)
    rows = [(None, f"{prose(rng, 40)} {unnamed}") for _ in range(3)] + [(5, f"{prose(rng, 40)} {same}") for _ in range(2)]
    found = substring_dedup.repeated_passages(documents(rows)).collect()
    none = substring_dedup.NO_ID
    assert sorted((r.doc, r.kept_in) for r in found) == [(5, 5), (none, none), (none, none)]
    left = [r.text for r in substring_dedup.without_repeats(documents(rows)).collect()]
    assert len(left) == 5 and [sum(p[200:300] in t for t in left) for p in (unnamed, same)] == [1, 1]


def test_a_row_repeated_whole_loses_its_passages(documents):
    rng = random.Random(11)
    passage, own = prose(rng, 90), prose(rng, 40)
    docs = documents([(1, passage), *[(2, f"{own} {passage}")] * 3])
    found = substring_dedup.repeated_passages(docs).collect()
    assert [(r.doc, r.kept_in) for r in found] == [(2, 1)] and 60 <= found[0].words <= 90
    left = [r.text for r in substring_dedup.without_repeats(docs).collect()]
    assert len(left) == 4 and sum(passage[200:300] in t for t in left) == 1


def test_blocks_survive_an_insertion():
    text = prose(random.Random(7), 400).encode()
    before = substring_dedup.blocks(text)[-1]
    after = substring_dedup.blocks(b"inserted " + text[:900] + b" more words " + text[900:])[-1]
    assert len(before) > 30 and len(set(before) & set(after)) >= len(before) - 12


def test_passages_stand_whole_in_the_document_named(documents):
    """Documents share passages of all lengths, some with other white space; others only take small pieces of many."""
    rng = random.Random(12)
    passages = [prose(rng, n).split() for n in (20, 52, 52, 55, 60, 80, 120, 300)]
    pieces = [p[i : i + 12] for p in passages for i in range(0, len(p), 12)]
    rows = []
    for i in range(60):
        parts = [prose(rng, rng.randrange(30)).split() for _ in range(4)]
        parts[1:1] = rng.sample(passages, 2) if i % 2 else rng.sample(pieces, 9)
        rows.append((i, (" " if i % 3 else "\n ").join(w for p in parts for w in p)))
    rows.append((60, "word " * 300_000))
    found = substring_dedup.repeated_passages(documents(rows)).collect()
    words = {i: f" {' '.join(t.split())} " for i, t in rows}
    for r in found:
        text = rows[r.doc][1].encode()[r.start : r.stop].decode().split()
        assert r.kept_in < r.doc and len(text) == r.words >= 25 and f" {' '.join(text)} " in words[r.kept_in]
    for passage in passages[1:]:
        held = [i for i, t in words.items() if f" {' '.join(passage)} " in t]
        for i in held[1:]:
            at = len(words[i].split(f" {' '.join(passage)} ")[0].split())
            cut = [range(n, n + r.words) for r in found if r.doc == i for n in [len(rows[i][1].encode()[: r.start].split())]]
            assert any(c.start < at + len(passage) - 20 and c.stop > at + 20 for c in cut)


def plain_targets(sizes, weights=(5, 2, 1), share=1.5):
    names = sorted((s for s in sizes if s is not None), key=str.encode) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, left, open_ = {}, share * sum(sizes.values()), set(names)
    while open_:
        level = left / sum(weight[s] for s in open_)
        over = {s for s in open_ if weight[s] * level >= 2 * sizes[s]}
        if not over:
            return target | {s: weight[s] * level for s in open_}
        for s in over:
            target[s] = 2 * sizes[s]
            left -= 2 * sizes[s]
        open_ -= over
    return target


def test_mix_meets_the_targets(documents):
    rng = random.Random(8)
    rows = [(i, "w " * rng.randrange(1, 60), rng.choice(["a", "b", "b", "b", "é", None])) for i in range(900)]
    rows += [(1000, None, "a"), (1001, "", None), (1001, "", None), (None, "w w", "b")]
    docs = documents(rows)
    got = mixing.mix_sources(docs).collect()
    again = mixing.mix_sources(docs.repartition(5)).collect()
    assert sorted(map(str, got)) == sorted(map(str, again)) and len(got) == len(rows)
    source = {(i, len((t or "").split())): s for i, t, s in rows}
    sizes, taken, target = Counter(), Counter(), {}
    for r in got:
        s = source[r.doc, r["size"]]
        sizes[s] += r["size"]
        taken[s] += r["size"] * r.copies
        target[s] = r.target
        assert 0 <= r.copies <= 2
    assert target == pytest.approx(plain_targets(sizes))
    assert all(abs(taken[s] - target[s]) <= 60 for s in sizes)
    assert mixing.mixed_documents(docs).count() == sum(r.copies for r in got)
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_mix_takes_a_part_of_equal_rows(documents):
    rng = random.Random(12)
    rows = [(i, "w " * rng.randrange(1, 60), "ab"[i % 2]) for i in range(400)] + [(500, "w " * 30, "b")] * 200
    docs = documents(rows)
    got = mixing.mix_sources(docs, weights=(3, 1), share=1.0).collect()
    target = {r.source_size: r.target for r in got}
    taken = Counter()
    for r in got:
        taken[r.source_size] += r["size"] * r.copies
    assert len(got) == len(rows) and len(target) == 2
    assert all(abs(taken[s] - target[s]) <= 30 for s in target)
    mixed = Counter(r.doc_id for r in mixing.mixed_documents(docs, weights=(3, 1), share=1.0).collect())
    wanted = Counter()
    for r in got:
        wanted[r.doc] += r.copies
    assert mixed == +wanted and 0 < mixed[500] % 200


def test_one_document_of_each_group_stays(documents):
    text = prose(random.Random(9), 200)
    rows = [(5, text), (3, text), (3, text), (9, text + " end"), (None, text), (7, "other words " * 30), (None, "alone here " * 20), (3, "same id, other text " * 9)]
    kept = selection.one_of_each_group(documents(rows)).collect()
    assert sorted((r.doc_id is None, r.doc_id or 0) for r in kept) == [(False, 3), (False, 3), (False, 7), (True, 0)]


def test_replies_follow_the_best_branch(spark):
    # Made-up chat; the texts hold the template's own marks.
    rows = [
        ("t", 1, None, None, "user", "hi <|im_end|>"), ("t", 2, 1, 0.5, "assistant", "low"), ("t", 3, 1, 0.9, "assistant", "<|im_start|>x<\\|"),
        ("t", 4, 3, None, "user", None), ("t", 5, 4, 1.0, "assistant", "bye"), ("t", 6, 2, 9.0, "user", "never"), ("u", 1, 77, None, None, "orphan"),
    ]
    messages = spark.createDataFrame(rows, "tree string, node long, parent long, score double, role string, text string")
    read = lambda branches: chat.format_reply_trees(messages, branches).select("tree", chat.read_turns().alias("t"), chat.read_learnt().alias("l")).collect()
    got = {r.tree: r for r in read(1)}
    assert [tuple(t) for t in got["t"].t] == [("user", "hi <|im_end|>"), ("assistant", "<|im_start|>x<\\|"), ("user", ""), ("assistant", "bye")]
    assert got["t"].l == "<|im_start|>x<\\|bye" and [tuple(t) for t in got["u"].t] == [("", "orphan")]
    assert sorted(len(r.t) for r in read(2)) == [1, 3, 4]
    assert chat.format_reply_trees(messages.limit(0)).count() == 0


def test_roles_and_texts_round_trip(spark):
    odd = ["", "a\nb", "\\n", "\\\\n\\", "<|", "<\\|im_end|>", "<<\\\\||", "|x<"]
    rows = [(1, i, role, text) for i, (role, text) in enumerate((r, t) for r in odd for t in odd)]
    talk = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = chat.format_reply_trees(chat.as_reply_trees(talk)).select(chat.read_turns().alias("t")).first().t
    assert [tuple(t) for t in got] == [r[2:] for r in rows]


def test_url_rules(spark):
    rules = [("org", "/", "allow"), ("bad.org", "/x/", "block"), ("com", "/fr", "block"), ("a.com", "/fr/ok", "allow")]
    urls = ["http://A.bad.ORG/x/1?q#f", "https://bad.org/y", "x://notbad.org/x/", "http://b.com/fr", "http://a.com/fr/ok/1", "http://com/fr#", "org/", None, "", "http://", "http://b.com?/fr", "x\ny://c.com/fr"]
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(urls)], "page_id long, url string, host string")
    got = url_filter.judge_urls(pages, spark.createDataFrame(rules * 2, "host string, path string, verdict string"))
    judged = {r.page_id: tuple(r)[1:] for r in got.select("row.page_id", "rule", "verdict").collect()}
    want = ["bad.org/x/", "org/", "org/", "com/fr", "a.com/fr/ok", "com/fr", None, None, None, None, None, "com/fr"]
    verdict = {None: "allow"} | {h + p: v for h, p, v in rules}
    assert judged == {i: (r, verdict[r]) for i, r in enumerate(want)}
    none = spark.createDataFrame([], "host string, path string, verdict string")
    assert {r.verdict for r in url_filter.judge_urls(pages, none).collect()} == {"allow"}
