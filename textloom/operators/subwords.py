"""Learn a byte-level subword vocabulary and its merge rules from a corpus.

Learning joins the most frequent adjacent pair of symbols again and again.
The distinct pieces of text stay distributed, and one pass over them serves
many joins. The driver guesses the next joins from a bounded sample of
frequent pieces. Spark then applies them in order to all pieces, and returns
by how much each join changes the count of each pair. With these exact counts
the driver takes joins as long as the guess is the true best pair, and guesses
anew from there. The sample thus decides how many passes are needed, never
the result. Everything on the driver is bounded by the sample and the
vocabulary, not by the corpus.
"""

from __future__ import annotations

import heapq
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textloom.operators.vocabulary import MASK_TOKEN, SPECIALS
from textloom.session import discard, materialize, output_dir, spread

# How texts are cut before symbols are joined; (?U) makes \s Unicode white space.
PIECE = r"(?U)'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Bytes written as their own code point; the others are written as 256, 257 and so on.
PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
OTHERS = [b for b in range(256) if b not in PRINTABLE]
BYTE_CHARS = sorted(map(chr, [*PRINTABLE, *range(256, 256 + len(OTHERS))]))

MERGES_SCHEMA = "merge_rank int, left string, right string, count long, id int"
Pair = tuple[str, str]


def byte_characters(text: Column) -> Column:
    """The UTF-8 bytes of ``text``, one visible character each."""
    one_each = F.decode(F.encode(text, "UTF-8"), "ISO-8859-1")
    return F.translate(one_each, "".join(map(chr, OTHERS)), "".join(chr(256 + i) for i in range(len(OTHERS))))


def piece_counts(df: DataFrame, text_col: str = "text") -> DataFrame:
    """Distinct pieces of all texts as ``symbols`` (one a byte) with their ``count``; null texts have none."""
    pieces = spread(df.select(text_col)).select(F.explode(F.regexp_extract_all(text_col, F.lit(PIECE), F.lit(0))).alias("piece"))
    counts = pieces.groupBy("piece").agg(F.count(F.lit(1)).alias("count"))
    return counts.select(F.split(byte_characters(F.col("piece")), "").alias("symbols"), "count")


class Pieces:
    """Pieces of text as symbols, with an index from pairs to the pieces that hold them."""

    def __init__(self, symbols: Iterable[list[str]], counts: Iterable[int]):
        self.symbols, self.counts = list(symbols), list(counts)
        self._holders: dict[Pair, set[int]] = defaultdict(set)
        for i, piece in enumerate(self.symbols):
            for pair in pairwise(piece):
                self._holders[pair].add(i)

    def join(self, left: str, right: str) -> Counter[Pair]:
        """Join the pair everywhere, leftmost first; returns the change in each pair's count."""
        changes: Counter[Pair] = Counter()
        for i in self._holders.pop((left, right), ()):
            old, new = self.symbols[i], []
            for symbol in old:
                # A joined symbol is longer than ``left``, so it can't be taken for it again.
                if new and symbol == right and new[-1] == left:
                    new[-1] = left + right
                else:
                    new.append(symbol)
            if len(new) == len(old):
                continue  # an earlier join has removed the pair from this piece
            for pair in pairwise(old):
                changes[pair] -= self.counts[i]
            for pair in pairwise(new):
                changes[pair] += self.counts[i]
                self._holders[pair].add(i)
            self.symbols[i] = new
        return changes


class PairCounts:
    """Positions of every pair, with quick access to the most frequent one."""

    def __init__(self, counts: dict[Pair, int]):
        self.counts = dict(counts)
        self._queue = [(-n, *pair) for pair, n in self.counts.items()]
        heapq.heapify(self._queue)

    def change(self, changes: dict[Pair, int]) -> None:
        for pair, by in changes.items():
            if by:
                n = self.counts.pop(pair, 0) + by
                if n:
                    self.counts[pair] = n
                    heapq.heappush(self._queue, (-n, *pair))

    def best(self) -> Pair | None:
        """The pair with the most positions, at least two; ties by left, then right."""
        while self._queue and self.counts.get(self._queue[0][1:]) != -self._queue[0][0]:
            heapq.heappop(self._queue)
        return self._queue[0][1:] if self._queue and self._queue[0][0] <= -2 else None


def _guess(sample: Pieces, counts: PairCounts, steps: int) -> list[Pair]:
    """The next joins, if pairs changed only as they do in the sample."""
    sample, counts, guess = Pieces(sample.symbols, sample.counts), PairCounts(counts.counts), []
    while len(guess) < steps and (pair := counts.best()):
        guess.append(pair)
        counts.change(sample.join(*pair))
        # The sample may lack pieces of this pair; joined everywhere, it has no position left.
        counts.change({pair: -counts.counts.get(pair, 0)})
    return guess


def _joined(batches: Iterable[pa.RecordBatch], done: list[Pair]) -> Iterator[Pieces]:
    for batch in batches:
        pieces = Pieces(batch.column("symbols").to_pylist(), batch.column("count").to_pylist())
        for pair in done:
            pieces.join(*pair)
        yield pieces


def _apply(state: DataFrame, done: list[Pair]) -> DataFrame:
    """The pieces after the joins ``done``."""

    def run(batches):
        for pieces in _joined(batches, done):
            yield pa.RecordBatch.from_pydict({"symbols": pieces.symbols, "count": pieces.counts})

    return state.mapInArrow(run, "symbols array<string>, count long")


def _changes(state: DataFrame, done: list[Pair], guess: list[Pair]) -> dict[int, dict[Pair, int]]:
    """By how much each guessed join, in order, changes the count of each pair over all pieces."""
    names = ["step", "left", "right", "by"]

    def run(batches):
        for pieces in _joined(batches, done):
            rows = [(step, *pair, by) for step, join in enumerate(guess) for pair, by in pieces.join(*join).items() if by]
            if rows:
                yield pa.RecordBatch.from_pydict(dict(zip(names, map(list, zip(*rows)))))

    changes: dict[int, dict[Pair, int]] = defaultdict(dict)
    sums = state.mapInArrow(run, "step long, left string, right string, by long").groupBy(*names[:3]).agg(F.sum("by").alias("by"))
    for step, left, right, by in sums.collect():
        changes[step][left, right] = by
    return changes


def learn_subwords(
    df: DataFrame,
    text_col: str = "text",
    max_tokens: int = 8000,
    sample_pieces: int = 50_000,
    max_steps: int = 1024,
) -> tuple[DataFrame, DataFrame]:
    """Token table (token, id) and merge rules (merge_rank, left, right, count, id) of a corpus.

    Repeated texts count each time; null and empty texts add nothing. Learning
    stops at ``max_tokens`` tokens, or when no pair has two positions. Ids go
    to the four leading specials, the 256 byte characters, every new joined
    symbol in order, and ``<mask>``. ``count`` is the number of positions of
    the pair when it was joined. A symbol that two different pairs give has
    one id. ``sample_pieces`` bounds the sample for guesses, ``max_steps`` the
    joins tried in one pass.
    """
    spark = df.sparkSession
    partitions = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    path = output_dir(spark, "subword_pieces")
    state = materialize(piece_counts(df, text_col).filter("size(symbols) > 1").repartition(partitions), "subword_pieces", path=path)
    adjacent = F.arrays_zip(F.expr("slice(symbols, 1, size(symbols) - 1)").alias("left"), F.expr("slice(symbols, 2, size(symbols) - 1)").alias("right"))
    pairs = state.select(F.inline(adjacent), "count").groupBy("left", "right").agg(F.sum("count"))
    counts = PairCounts({(left, right): n for left, right, n in pairs.collect()})
    frequent = state.orderBy(F.desc("count"), "symbols").limit(sample_pieces).collect()
    sample = Pieces([r["symbols"] for r in frequent], [r["count"] for r in frequent])

    ids = dict(SPECIALS) | {c: len(SPECIALS) + i for i, c in enumerate(BYTE_CHARS)}
    merges: list[tuple[str, str, int]] = []
    done: list[Pair] = []  # joins taken since the pieces were last written
    steps = 64
    while len(ids) + 1 < max_tokens and (guess := _guess(sample, counts, steps)):
        changes = _changes(state, done, guess)
        right_guesses = 0
        for step, pair in enumerate(guess):
            if len(ids) + 1 >= max_tokens or counts.best() != pair:
                break
            merges.append((*pair, counts.counts[pair]))
            if (token := "".join(pair)) != MASK_TOKEN:
                ids.setdefault(token, len(ids))
            counts.change(changes[step])
            sample.join(*pair)
            done.append(pair)
            right_guesses += 1
        steps = min(max_steps, max(16, 2 * right_guesses))
        if len(done) >= max_steps:
            new_path = output_dir(spark, "subword_pieces")
            state = materialize(_apply(state, done).filter("size(symbols) > 1"), "subword_pieces", path=new_path)
            discard(spark, path)
            path, done = new_path, []
    discard(spark, path)

    ids[MASK_TOKEN] = len(ids)
    rules = [(rank, left, right, n, ids[left + right]) for rank, (left, right, n) in enumerate(merges)]
    return spark.createDataFrame(list(ids.items()), "token string, id int"), spark.createDataFrame(rules, MERGES_SCHEMA)
