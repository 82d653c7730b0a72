"""Learnt subword tables against a plain learner over all pieces."""

from __future__ import annotations

from collections import Counter
from itertools import pairwise

import pytest
import regex

from textloom.operators.subwords import BYTE_CHARS, learn_subwords
from textloom.operators import tokenize
from textloom.operators.tokenize import tokenize_bpe
from textloom.operators.vocabulary import validate_vocabulary
from textloom.session import table

PIECE = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


def visible(piece: str) -> list[str]:
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    hidden = [b for b in range(256) if b not in shown]
    return [chr(b if b in shown else 256 + hidden.index(b)) for b in piece.encode()]


def plain_merges(texts: list[str | None], limit: int) -> list[tuple[str, str, int]]:
    """Recount every pair before each join."""
    pieces = Counter(p for t in texts for p in PIECE.findall(t or ""))
    state, merges = [(visible(p), n) for p, n in pieces.items()], []
    tokens = {"<s>", "<pad>", "</s>", "<unk>", "<mask>", *BYTE_CHARS}
    while len(tokens) < limit:
        counts = Counter()
        for symbols, n in state:
            for pair in pairwise(symbols):
                counts[pair] += n
        best = min(counts, key=lambda p: (-counts[p], p), default=None)
        if best is None or counts[best] < 2:
            break
        merges.append((*best, counts[best]))
        tokens.add("".join(best))
        for symbols, _ in state:
            i = 0
            while i < len(symbols) - 1:
                if (symbols[i], symbols[i + 1]) == best:
                    symbols[i : i + 2] = ["".join(best)]
                i += 1
    return merges


def frame(spark, texts):
    return spark.createDataFrame([(t,) for t in texts], "text string")


def test_joins_of_one_short_text(spark):
    _, merges = learn_subwords(frame(spark, ["aaab aaab"]))
    assert sorted(map(tuple, merges.collect())) == [(0, "a", "a", 4, 260), (1, "a", "b", 2, 261), (2, "aa", "ab", 2, 262)]


# Made-up texts: repeated rows, special tokens as text, other scripts, odd spaces and long runs.
ODD = ["<mask> <mask> <s><s>", None, "", "über naïve Ärger über 漢字漢字", "it's they'll   go  now\n\n", "a" * 999, "abab" * 50, "abab" * 50, "\U0001f600\U0001f600 !!"]


@pytest.mark.parametrize("sample_pieces, max_steps", [(50_000, 1024), (2, 7)])
def test_odd_texts_equal_a_plain_learner(spark, sample_pieces, max_steps):
    vocab, merges = learn_subwords(frame(spark, ODD), sample_pieces=sample_pieces, max_steps=max_steps)
    got = merges.orderBy("merge_rank").collect()
    assert [(r.left, r.right, r["count"]) for r in got] == plain_merges(ODD, 8000)
    ids = dict(map(tuple, vocab.collect()))
    assert all(ids[r.left + r.right] == r.id for r in got)
    assert all(r.passed for r in validate_vocabulary(vocab, merges).collect())


def test_posts_equal_a_plain_learner(spark, sf001):
    posts = table(spark, sf001, "tweets").select("text")
    vocab, merges = learn_subwords(posts, max_tokens=700, sample_pieces=200)
    got = [(r.left, r.right, r["count"]) for r in merges.orderBy("merge_rank").collect()]
    assert got == plain_merges([r.text for r in posts.collect()], 700)
    assert vocab.count() == 700 and all(r.passed for r in validate_vocabulary(vocab, merges).collect())


def test_a_corpus_without_texts_has_the_fixed_tokens_only(spark):
    vocab, merges = learn_subwords(frame(spark, [None, ""]))
    assert vocab.count() == 261 and merges.count() == 0


def test_learnt_tables_encode_texts(spark):
    texts = frame(spark, ["low lower lowest", "low low"]).selectExpr("text", "text as key")
    vocab, merges = learn_subwords(texts)
    names = {i: t for t, i in vocab.collect()}
    got = {r.key: "".join(names[i] for i in r.input_ids[1:-1]) for r in tokenize_bpe(texts, "key", "text", vocab, merges).collect()}
    assert got == {t: t.replace(" ", "Ġ") for t in got}


def test_repeated_words_are_encoded_once(monkeypatch):
    """Made-up texts with all kinds of white space; the ids are those of the whole texts."""
    text = "it's low low low\u00e9 12 low!"
    texts = [text, text, "", " ", " low", "low ", "low  low", "low\n low", "low\tlow", "low\u3000 low", "\x1c low \x1c"]
    whole = tokenize._bpe_tokenizer({c: i for i, c in enumerate(["<unk>", *BYTE_CHARS, "lo", "low", "\u0120low"])},
                                    [("l", "o"), ("lo", "w"), ("\u0120", "low")])
    encoded = []

    class Counting:
        def encode(self, piece, **options):
            encoded.append(piece)
            return whole.encode(piece, **options)

    for limit in (tokenize.MAX_KEPT_PIECES, 2):
        monkeypatch.setattr(tokenize, "MAX_KEPT_PIECES", limit)
        pieces = tokenize._Pieces(Counting())
        got = [[i for p in tokenize._pieces(t) for i in pieces[p]] for t in texts]
        assert got == [whole.encode(t).ids for t in texts]
        assert len(pieces) <= limit
        assert limit == 2 or len(encoded) == len(set(encoded))
