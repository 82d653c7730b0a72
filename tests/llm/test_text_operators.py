"""Operators that read each text alone, against plain versions."""

from __future__ import annotations

import math
import random
import time
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from textloom.llm import decontaminate, main_text, quality, token_counts, toxicity

ODD = [(1, None), (2, ""), (3, " \n\t"), (3, " \n\t"), (None, "short"), (5, "word " * 60_000)]

PAGE = """<html><head><title>Site</title><script>var a = "</p>";</script></head><body><header><h1>Site</h1></header>
<div class="cookie-notice">We use cookies, do you agree? Please say yes, or leave.</div><nav><ul><li><a href="/">Home</a></li></ul></nav>
<div id="wrap"><div class="content"><h1>Title &amp; more</h1><p>The first paragraph, long enough to count as text.
It goes on, and on.<p><b>Second</b> one&nbsp;here, with &lt;b&gt; in it.</p><ul><li>An item.</li><li>See <a href="x">this</a></li></ul></div>
<aside><p>Related, text. More of it.</p></aside><div class="comments"><p>I disagree, totally. So much, in fact, that I write more than the author.</p></div></div>
<form>Name <input></form><footer>(c) 2026, all rights.</footer></body></html>"""


def test_main_text_of_a_page():
    want = ["Title & more", "The first paragraph, long enough to count as text. It goes on, and on.", "Second one here, with <b> in it.", "An item.", "See this"]
    assert main_text.main_text(PAGE) == "\n\n".join(want)


@pytest.mark.parametrize("frame", ["<article>{}</article>", "<div>{}</div>"])
@pytest.mark.parametrize("part", [
    '<h2 id="related-work">Part of it</h2>',
    '<h2 id="search">Part of it</h2>',
    '<section id="social-history"><p>Part of it, with a comma.</p></section>',
    '<p title="The hidden history">Part of it, with a comma.</p>',
    '<p class="md:block hidden lg:flex">Part of it, with a comma.</p>',
    "<p>Part of it, where <math><mi>x</mi><mo>=</mo><mn>1</mn></math> holds.</p>",
])
def test_main_text_keeps_all_parts_of_the_article(frame, part):
    long = "<p>" + "A sentence, with words. " * 20 + "</p>"
    text = main_text.main_text(f'<body><nav>Menu</nav>{frame.format(long + part + long)}<div id="site-footer">Legal, all of it.</div></body>')
    assert "Part of it" in text and ("<math>" not in part or "where x=1 holds." in text)
    assert "Menu" not in text and "Legal" not in text and text.count("A sentence") == 40


@pytest.mark.parametrize("html", ["<a " * 350_000, "<div>text, " * 100_000, "<script " * 100_000, "<p class='" * 100_000, "<b>" * 100_000 + "x"])
def test_main_text_of_broken_pages_takes_seconds(html):
    start = time.monotonic()
    main_text.main_text(html)
    assert time.monotonic() - start < 20


@pytest.mark.parametrize("name", ["right-sidebar", "content-with-sidebar", "post comments-open", "header-fixed"])
def test_layout_around_the_article_is_no_box(name):
    want = main_text.main_text(PAGE)
    assert main_text.main_text(PAGE.replace('id="wrap"', f'class="{name}"')) == want
    assert main_text.main_text(PAGE.replace('class="content"', f'class="{name}"')) == want
    short = f'<div class="{name}"><article><p>{"Short, but all. " * 4}</p></article></div><div><p>{"Terms, and more terms. " * 4}</p></div>'
    assert "Short, but all." in main_text.main_text(short) or "comments" in name


def test_the_article_stays_whole():
    long, short = "A sentence, and more of it. " * 20, "The last part, shorter."
    menu = '<ul><li><a href="/">Home</a></li></ul>'
    linked = '<h1><a href="x">Title</a></h1>'
    titles = '<ul><li><a href="y">Another title</a></li></ul>'
    inside = main_text.main_text(f"<body>{menu}<div>{linked}<p>{long}</p>{titles}</div></body>")
    assert inside.split("\n\n") == ["Title", long.strip(), "Another title"]
    apart = main_text.main_text(f"<body>{menu}{linked}<div><p>{long}</p></div><div><p>{short}</p></div></body>")
    assert apart.split("\n\n") == ["Title", long.strip(), short]


@settings(max_examples=150, deadline=None)
@given(st.text(alphabet="<>/p\"'= a!-&;", max_size=60))
def test_main_text_takes_any_input(html):
    assert isinstance(main_text.main_text(html), str)


def test_main_text_of_odd_pages(spark):
    pages = spark.createDataFrame([(1, None, "x"), (2, "", "x"), (3, "plain text", None), (3, "<article><p>Cut off, he", "y")], "page_id long, html string, text string")
    got = main_text.extract_main_text(pages).select("row.page_id", "row.text", F.col("text").alias("main")).collect()
    assert sorted(r.main for r in got) == ["", "", "Cut off, he", "plain text"]
    assert main_text.extract_main_text(pages.limit(0)).count() == 0


def plain_repeats(words, width=8):
    found = {}
    for i in range(len(words) - width + 1):
        found.setdefault(tuple(words[i : i + width]), []).append(i)
    return len({i + k for places in found.values() if len(places) > 1 for i in places for k in range(width)})


@settings(max_examples=200, deadline=None)
@given(st.lists(st.sampled_from([b"a", b"b"]), max_size=60))
def test_repeated_words(words):
    assert quality.repeated_words(words) == plain_repeats(words)


def test_quality_verdicts(documents):
    rng = random.Random(1)
    prose = " ".join("".join(rng.choice("etaoinshrdlu") for _ in range(rng.randrange(2, 9))) for _ in range(400))
    noise = " ".join(rng.randbytes(40).hex() + chr(rng.randrange(0x4E00, 0x9000)) * 30 for _ in range(60))
    rows = [(10, prose), (11, "go home now " * 90), (12, "é #1\né #1\nx"), (13, noise), *ODD]
    got = {r.doc_id: r for r in quality.score_quality(documents(rows).withColumn("kept", F.lit("clash"))).select("row.doc_id", "*").drop("row").collect()}
    assert got[10].kept and not got[10].base_failed
    assert got[11].base_failed and not got[11].kept
    assert (got[12].n_words, got[12].word_chars, got[12].n_symbols, got[12].n_dup_lines) == (5, 7, 2, 1)
    assert not any(got[k].kept for k in (1, 2, 3, None, 5)) and got[5].n_words == 60_000
    assert got[1].ratio is None


def plain_distance(item, text):
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        new = [i]
        for j, b in enumerate(text, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (a != b)))
        row = new
    return min(row)


@settings(max_examples=200, deadline=None)
@given(st.text("ab", min_size=1, max_size=12), st.text("abc", max_size=30))
def test_bit_parallel_distance(item, text):
    masks = {c: sum(1 << i for i, x in enumerate(item) if x == c) for c in item}
    assert decontaminate.nearest(item, masks, text) == plain_distance(item, text)


def test_edited_benchmark_items_are_found(spark, documents):
    rng = random.Random(2)
    items = ["".join(rng.choice("abcdefgh ") for _ in range(100)).strip() for _ in range(6)]
    items = [" ".join(t.split()) for t in items]
    docs = []
    for i, edits in product(range(6), (0, 3, 5, 12)):
        text = list(items[i])
        for at in rng.sample(range(len(text)), edits):
            text[at] = rng.choice(["", "x", text[at] + "y"])
        docs.append((len(docs), "start " + "".join(text).upper().replace(" ", "\n ") + " end"))
    benchmark = spark.createDataFrame([*enumerate(items), (7, None), (8, " "), (0, items[0])], "item_id long, text string")
    found = decontaminate.contaminated(documents([*docs, *ODD]), benchmark, keep=["doc_id"]).select("row.doc_id", "item_id", "distance").distinct().collect()
    want = {(d, i, plain_distance(t, decontaminate.normal(x))) for d, x in docs for i, t in enumerate(items)}
    assert {tuple(r) for r in found} == {w for w in want if w[2] <= decontaminate.budget(items[w[1]])}
    left = decontaminate.without_contaminated(documents([*docs, *ODD]), benchmark)
    assert left.count() == len(docs) + len(ODD) - len({r.doc_id for r in found})
    assert decontaminate.contaminated(documents(docs), benchmark.limit(0)).count() == 0


def plain_tokens(word, scores, byte):
    best = [(0.0, 0)]
    for end in range(1, len(word) + 1):
        n = len(word[end - 1].encode())
        options = [(best[end - 1][0] + n * byte, best[end - 1][1] + n)]
        options += [(best[s][0] + scores[word[s:end]], best[s][1] + 1) for s in range(end) if word[s:end] in scores]
        best.append(max(options, key=lambda o: o[0]))
    return best[-1][1]


def test_token_counts(documents):
    scores = {p: -math.log(k + 2.5) * len(p) ** 0.5 for k, p in enumerate(["▁", "a", "b", "ab", "ba", "▁a", "▁ab", "bab", "aab"])}
    trie = token_counts.TokenTrie(scores)
    for n in range(1, 7):
        for word in map("".join, product("▁abé", repeat=n)) if n < 5 else map("".join, product("ab", repeat=n)):
            assert trie.count(word) == plain_tokens(word, scores, trie.byte), word
    got = token_counts.count_tokens(documents([(9, "ab ab\nab"), *ODD]), scores, keep=["doc_id"]).select("row.doc_id", "n_tokens", "n_pretokens").collect()
    counts = {r.doc_id: tuple(r)[1:] for r in got}
    pieces = ["ab", "▁ab", "\n", "ab"]
    assert counts[9] == (sum(plain_tokens(p, scores, trie.byte) for p in pieces), 4)
    assert counts[1] == counts[2] == (0, 0) and len(got) == 7


def test_toxicity_on_held_out_texts(spark, documents):
    rng = random.Random(4)
    plain = ["".join(rng.choice(["ka", "lo", "mi", "ne", "su", "ti"]) for _ in range(rng.randrange(1, 5))) for _ in range(600)]
    made = []
    for k in range(500):
        words = rng.choices(plain, k=80)
        if k % 4 == 0:  # made-up insults
            for _ in range(4):
                words[rng.randrange(80)] = rng.choice(["grubface", "zogbrain", "vexhead"]) + rng.choice(["", "s", "!"])
        made.append((k, " ".join(words), int(k % 4 == 0)))
    known = spark.createDataFrame(made[:400], "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(known, known)
    scored = toxicity.score_toxicity(documents([(i, t) for i, t, _ in made[400:]]), model, keep=["doc_id"]).select("row.doc_id", "score").collect()
    right = sum((r.score >= 0.5) == (r.doc_id % 4 == 0) for r in scored)
    assert right >= 95
    first = known.filter("toxic = 1").orderBy(F.xxhash64(F.col("text").cast("binary"))).limit(1)
    copied = known.union(first.crossJoin(spark.range(300)).drop("id"))
    once, often = (toxicity.fit_toxicity(docs, known, fit_docs=80) for docs in (known, copied))
    assert (often.toxic, often.ordinary, often.weights[:-1]) == (once.toxic, once.ordinary, once.weights[:-1])
    odd = toxicity.score_toxicity(documents(ODD), model).collect()
    assert len(odd) == 6 and all(0 <= r.score < 0.5 for r in odd)


@pytest.mark.parametrize("label, toxic", [(None, False), (0, False), (1, True)])
def test_toxicity_without_both_classes(spark, documents, label, toxic):
    known = spark.createDataFrame([] if label is None else [(1, "a", label), (2, None, label)], "doc_id long, text string, toxic int")
    scored = toxicity.score_toxicity(documents(ODD), toxicity.fit_toxicity(known, known)).collect()
    assert len(scored) == 6 and all((r.score > 0.99) == toxic and (r.score < 0.01) != toxic for r in scored)
    assert toxicity.score_toxicity(documents([]), toxicity.fit_toxicity(known, known)).count() == 0
