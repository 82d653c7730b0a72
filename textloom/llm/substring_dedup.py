"""Remove passages that other documents hold already.

Texts are cut into small chunks where a gear rolling hash of the last few
bytes says so. The cuts depend on the text around them alone, so a passage
falls into the same chunks wherever it stands, and an insertion moves only
the chunks it touches.

Consecutive chunks that together have enough words make a block. Equal
digests of blocks mean that one document holds all of the other's words.
Few blocks are compared: of those that start in a short stretch of chunks,
the one whose start has the smallest hash. The same ones are thereby taken
in every document that holds the passage. Blocks that overlap and stand
equally far apart in both documents are one passage.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from textloom.llm.batches import annotate, utf8
from textloom.session import materialize, table

# One word in 2 ** CUT_BITS starts a chunk; no chunk has more than MAX_CHUNK_WORDS.
CUT_BITS = 1
MAX_CHUNK_WORDS = 32
# Words that a repeated passage has at least. Those at its ends that don't fill a
# chunk don't count, so passages are some words longer.
MIN_RUN_WORDS = 25
# Of so many chunks in a row, one at least starts a block that is compared.
STRETCH = 7

NO_ID = (1 << 63) - 1

GEAR = np.random.default_rng(20240229).integers(0, 1 << 16, 256, np.uint16)
SPACES = np.isin(np.arange(256), list(b" \t\n\x0b\x0c\r"))


def rolling_hash(data: np.ndarray) -> np.ndarray:
    """Gear hash after each byte, of the last 8 bytes.

    ``h = (h << 1) + GEAR[byte]`` for all places at once, by doubling the window.
    """
    h = GEAR[data]
    for width in (1, 2, 4):
        shifted = h.copy()
        shifted[width:] += h[:-width] << np.uint16(width)
        h = shifted
    return h


def chunk_starts(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte offset of each word; for each chunk the number of its first word and the hash before it."""
    space = SPACES[np.frombuffer(text, np.uint8)]
    words = np.flatnonzero(~space & np.concatenate([[True], space[:-1]])) if len(text) else np.empty(0, np.int64)
    if not len(words):
        return words, words, np.empty(0, np.uint16)
    # The hash ends at the last letter of the word before, and takes all white space as one blank.
    even = np.frombuffer(b" ".join(text.split()), np.uint8)
    before = np.concatenate([np.zeros(1, np.uint16), rolling_hash(even)[np.flatnonzero(even == 32) - 1]])
    cut = before >> np.uint16(8 - CUT_BITS) & np.uint16((1 << CUT_BITS) - 1) == 0
    cut[0] = True
    first = np.flatnonzero(cut)
    since = np.arange(len(words)) - np.repeat(first, np.diff([*first, len(words)]))
    first = np.flatnonzero(since % MAX_CHUNK_WORDS == 0)
    return words, first, before[first]


def blocks(text: bytes | None, min_words: int = MIN_RUN_WORDS) -> list[np.ndarray]:
    """Byte offsets of start and stop, number of the first word, words, and digest of the blocks to compare."""
    text = text or b""
    words, first, order = chunk_starts(text)
    stop = np.searchsorted(first, first + min_words)
    whole = int(np.searchsorted(stop, len(first)))  # later blocks would end with the text, not with a chunk
    if not whole:
        return [np.empty(0, np.int64)] * 5
    # Multiplying spreads the bits, as all cuts have some in common.
    order = np.concatenate([(order[:whole] * np.uint16(40503)).astype(np.int64), np.full(STRETCH - 1, 1 << 16)])
    around = np.lib.stride_tricks.sliding_window_view(order, STRETCH)[: max(1, whole - STRETCH + 1)]
    taken = np.unique(around.argmin(1) + np.arange(len(around)))
    start, stop, word, end = words[first[taken]], words[first[stop[taken]]], first[taken], first[stop[taken]]
    digest = xxhash.xxh3_64_intdigest
    digests = [digest(b" ".join(text[a:b].split())) for a, b in zip(start.tolist(), stop.tolist())]
    return [start, stop, word, end - word, np.array(digests, np.uint64).view(np.int64)]


BLOCK = "doc long, content long, start int, stop int, word int, words int, digest long"


def document_blocks(docs: DataFrame, key: list[Column], text: str = "text", min_words: int = MIN_RUN_WORDS) -> DataFrame:
    """The blocks of every text, in columns ``BLOCK``; ``key`` are two longs that identify a document."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, contents = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            parts: list[list[np.ndarray]] = []
            for row, value in enumerate(batch.column(2).to_pylist()):
                found = blocks(value, min_words)
                parts.append([np.full(len(found[0]), row), *found])
                if len(parts) == 200 or row == batch.num_rows - 1:
                    row_of, *places, digest = (np.concatenate(c) for c in zip(*parts))
                    places = [pa.array(c.astype(np.int32)) for c in places]
                    yield pa.RecordBatch.from_arrays([pa.array(ids[row_of]), pa.array(contents[row_of]), *places, pa.array(digest)], names=["doc", "content", "start", "stop", "word", "words", "digest"])
                    parts = []

    return docs.select(*key, F.col(text).cast("binary")).mapInArrow(run, BLOCK)


def document_key(docs: DataFrame, id_col: str = "doc_id") -> list[Column]:
    """Two longs that identify a row: its id, where null counts as the largest, and a hash of all its columns."""
    return [F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("doc"), F.xxhash64(F.struct("*")).alias("content")]


# Bits of a place that tell documents with equal ids apart, and that number the words of a text.
CONTENT_BITS = WORD_BITS = 31


def document_place(word: Column) -> Column:
    """Document and word as one number that sorts by ``doc``, then content, then word.

    Hash aggregates take its minimum in place, while that of a struct has every row sorted.
    """
    content = F.shiftrightunsigned("content", 64 - CONTENT_BITS)
    low = content * F.lit(1 << WORD_BITS) + word
    return F.col("doc").cast("decimal(19,0)") * F.lit(1 << (CONTENT_BITS + WORD_BITS)).cast("decimal(19,0)") + low.cast("decimal(19,0)")


def repeated_passages(docs: DataFrame, text: str = "text", id_col: str = "doc_id", min_run_words: int = MIN_RUN_WORDS) -> DataFrame:
    """Passages that an earlier document holds already.

    Returns ``doc``, ``content`` (the document's key), ``start`` and
    ``stop`` (UTF-8 byte offsets), ``words`` and ``kept_in``, the id of an
    earlier document that holds the whole passage, white space aside.
    Repeats within one document are left alone. Different rows are different
    documents, also with the same id or without one; a row repeated whole is
    one document. Null, blank and short texts have no passages. An empty
    table gives none.
    """
    found = document_blocks(docs, document_key(docs, id_col), text, min_run_words)
    found = found.withColumn("document", document_place(F.lit(0))).withColumn("place", F.col("document") + F.col("word"))
    holders = found.groupBy("digest").agg(F.min("place").alias("first"), F.max("document").alias("last"), F.min("doc").alias("kept_in"))
    known = materialize(holders.filter("first < last").select("digest", "first", "kept_in"), "repeated_blocks")
    # The holder's own blocks lie less than one text after its first place.
    later = found.join(known, "digest").filter("document > first")
    # Equal for blocks that stand equally far apart in both documents.
    repeats = later.select("doc", "content", "start", "stop", "word", "words", "kept_in", (F.col("first") - F.col("word")).alias("origin"))
    along = Window.partitionBy("doc", "content", "origin").orderBy("word")
    reached = F.max(F.col("word") + F.col("words")).over(along.rowsBetween(Window.unboundedPreceding, -1))
    parted = repeats.withColumn("parted", F.when(F.col("word") <= reached, 0).otherwise(1))
    passages = (
        parted.withColumn("run", F.sum("parted").over(along))
        .groupBy("doc", "content", "origin", "run")
        .agg(F.min("start").alias("start"), F.max("stop").alias("stop"), F.min("word").alias("word"), F.max(F.col("word") + F.col("words")).alias("end"), F.min("kept_in").alias("kept_in"))
    )
    of_one = passages.groupBy("doc", "content").agg(F.sort_array(F.collect_list(F.struct("origin", "start", "stop", "word", "end", "kept_in"))).alias("passages"))
    return of_one.select("doc", "content", "passages").mapInArrow(_apart(min_run_words), PASSAGE)


PASSAGE = "doc long, content long, start int, stop int, words int, kept_in long"


def _apart(min_words: int):
    """Make a document's passages disjoint: what an earlier holder has is taken out of those of later ones."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, content, passages in zip(*(c.to_pylist() for c in batch.columns)):
                taken: list[tuple[int, int, int, int]] = []  # disjoint, in order: first word, end, start, stop
                for p in passages:
                    word, start, kept_in = p["word"], p["start"], p["kept_in"]
                    at = bisect_left(taken, word, key=lambda t: t[1])
                    free = []
                    for first, end, begin, stop in taken[at:]:
                        if first >= p["end"]:
                            break
                        free.append((word, first, start, begin))
                        word, start = end, stop
                    free.append((word, p["end"], start, p["stop"]))
                    for part in free:
                        if part[1] - part[0] >= min_words:
                            insort(taken, part)
                            rows.append((doc, content, *part[2:], part[1] - part[0], kept_in))
            types = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.int64()]
            columns = list(zip(*rows)) or [[]] * len(types)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["doc", "content", "start", "stop", "words", "kept_in"])

    return run


def without_repeats(docs: DataFrame, text: str = "text", id_col: str = "doc_id", min_run_words: int = MIN_RUN_WORDS) -> DataFrame:
    """``docs`` with repeated passages cut out of their texts.

    Documents of which nothing but white space is left go; documents that
    were blank before stay.
    """
    passages = repeated_passages(docs, text, id_col, min_run_words)
    cuts = materialize(passages.groupBy("doc", "content").agg(F.collect_list(F.struct("start", "stop")).alias("cuts")), "repeated_passages")
    packed = docs.select(F.struct("*").alias("row"), *document_key(docs, id_col))
    same = (packed.doc == cuts.doc) & (packed.content == cuts.content)
    both = packed.join(cuts, same, "left").select("row", "cuts")

    def run(rows: pa.StructArray) -> list[pa.Array]:
        out = []
        for value, spans in zip(utf8(rows.field("row"), text), rows.field("cuts").to_pylist()):
            for span in sorted(spans or [], key=lambda s: -s["start"]):
                value = value[: span["start"]] + value[span["stop"] :]
            out.append(None if value is None or spans and not value.strip() else value)
        return [pa.array(out, pa.binary()).cast(pa.string())]

    cut = annotate(both, run, T.StructType([T.StructField("left", T.StringType())]))
    cut = cut.filter(F.col("left").isNotNull() | F.col("row.cuts").isNull())
    return cut.select(*[F.col("left").alias(c) if c == text else F.col(f"row.row.`{c}`").alias(c) for c in docs.columns])


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every passage that a document shares with an earlier one."""
    found = repeated_passages(table(spark, data_dir, "documents"))
    return found.select(F.nullif("doc", F.lit(NO_ID)).alias("doc_id"), F.nullif("kept_in", F.lit(NO_ID)).alias("kept_in"), "start", "stop", F.col("words").alias("n_words"))
