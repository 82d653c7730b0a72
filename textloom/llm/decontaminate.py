"""Find benchmark items that occur in documents, edits included.

An item that occurs with at most ``k`` edits, cut into ``k + 1`` pieces,
leaves at least one piece untouched. All pieces of all items are searched at
once with an Aho-Corasick automaton. Around each hit, Myers' bit-parallel
algorithm measures the edit distance of the whole item.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from textloom.llm.batches import annotate
from textloom.session import table

# Edits allowed for each character of an item.
ERROR_RATE = 0.05
# Shorter items, such as a lone word, say nothing about contamination and only match whole.
MIN_EDITABLE = 40
# Characters of items that one pass over the documents looks for.
BLOCK_CHARS = 4_000_000


def normal(text: str | None) -> str:
    """Lower case, with one space for each run of white space."""
    return " ".join((text or "").lower().split())


def budget(item: str, error_rate: float = ERROR_RATE) -> int:
    return int(len(item) * error_rate) if len(item) >= MIN_EDITABLE else 0


def nearest(item: str, masks: dict[str, int], region: str) -> int:
    """Least edit distance between ``item`` and any substring of ``region`` (Myers 1999)."""
    m = len(item)
    full, last = (1 << m) - 1, 1 << m - 1
    up, down, score = full, 0, m  # vertical differences +1 and -1
    least = m
    for c in region:
        eq = masks.get(c, 0)
        diagonal = (((eq & up) + up) ^ up) | eq | down
        right, left = down | ~(diagonal | up) & full, up & diagonal
        if right & last:
            score += 1
        elif left & last:
            score -= 1
            least = min(least, score)
        right, left = right << 1 & full, left << 1 & full
        up, down = left | ~(diagonal | right) & full, right & diagonal
    return least


class Finder:
    """Finds a block of items, given as (item_id, text), in normalized texts."""

    def __init__(self, items: list[tuple[int | None, str]], error_rate: float = ERROR_RATE):
        self.items = []
        pieces: dict[str, list[tuple[int, int]]] = {}
        for item_id, text in items:
            k, masks = budget(text, error_rate), {}
            for i, c in enumerate(text):
                masks[c] = masks.get(c, 0) | 1 << i
            edges = [len(text) * i // (k + 1) for i in range(k + 2)]
            for a, b in zip(edges, edges[1:]):
                pieces.setdefault(text[a:b], []).append((len(self.items), a))
            self.items.append((item_id, text, k, masks))
        self.automaton = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self.automaton.add_word(piece, (len(piece), places))
        self.automaton.make_automaton()

    def find(self, text: str) -> list[tuple[int | None, int]]:
        """(item_id, distance) of every item in ``text``, at its best place."""
        best: dict[int, int] = {}
        seen: dict[int, tuple[int, int]] = {}
        for end, (size, places) in self.automaton.iter(text):
            for number, offset in places:
                if best.get(number) == 0:
                    continue
                item_id, item, k, masks = self.items[number]
                start = end + 1 - size - offset
                # All places of this item that the last measured region covers are done.
                low, high = seen.get(number, (1, 0))
                if low <= start <= high:
                    continue
                seen[number] = (start, start + 2 * k)
                distance = nearest(item, masks, text[max(0, start - k) : start + len(item) + 3 * k])
                if distance <= k:
                    best[number] = min(distance, best.get(number, distance))
        return [(self.items[n][0], d) for n, d in best.items()]


def _blocks(benchmark: DataFrame, item_id: str, text: str) -> Iterator[list[tuple[int | None, str]]]:
    """The items in blocks of bounded size; items without text are left out."""
    block, size = [], 0
    for r in benchmark.select(F.col(item_id).cast("long"), F.col(text)).toLocalIterator():
        item = normal(r[1])
        if not item:
            continue
        if size + len(item) > BLOCK_CHARS and block:
            yield block
            block, size = [], 0
        block.append((r[0], item))
        size += len(item)
    if block:
        yield block


MATCHES = T.ArrayType(T.StructType([T.StructField("item_id", T.LongType()), T.StructField("distance", T.IntegerType())]))


def _search(docs: DataFrame, items: list[tuple[int | None, str]], text: str, keep: list[str] | None, error_rate: float) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(items)
    task: list[Finder] = []
    kind = pa.list_(pa.struct([("item_id", pa.int64()), ("distance", pa.int32())]))

    def run(rows: pa.StructArray) -> list[pa.Array]:
        if not task:
            task.append(Finder(shared.value, error_rate))
        found = [task[0].find(normal(t)) for t in rows.field(text).to_pylist()]
        return [pa.array([[{"item_id": i, "distance": d} for i, d in f] for f in found], kind)]

    return annotate(docs, run, T.StructType([T.StructField("matches", MATCHES)]), keep)


def contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text", keep: list[str] | None = None,
                 item_id: str = "item_id", item_text: str = "text", error_rate: float = ERROR_RATE) -> DataFrame:
    """One row for each document and benchmark item that it holds: ``row``, ``item_id``, ``distance``.

    ``row`` has the document's columns (or those in ``keep``). Case and
    white space don't count. Null, empty and blank texts and items match
    nothing; repeated documents and items each give their own rows. The
    benchmark is searched in blocks, each in one pass over the documents.
    """
    found = [_search(docs, block, text, keep, error_rate) for block in _blocks(benchmark, item_id, item_text)]
    found = found or [_search(docs.limit(0), [], text, keep, error_rate)]
    every = found[0]
    for more in found[1:]:
        every = every.unionByName(more)
    return every.select("row", F.explode("matches").alias("match")).select("row", "match.item_id", "match.distance")


def without_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id",
                         item_text: str = "text", error_rate: float = ERROR_RATE) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item, in one pass for each block of items."""
    for block in _blocks(benchmark, item_id, item_text):
        docs = _search(docs, block, text, None, error_rate).filter(F.size("matches") == 0).select("row.*")
    return docs


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and its edit distance."""
    found = contaminated(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"), keep=["doc_id"])
    return found.select("row.doc_id", "item_id", "distance")
