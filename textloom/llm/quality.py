"""Rule-based quality scores and compression bands for whole documents.

Repetitive text compresses far better than prose, encrypted or encoded data
far worse. Both the whole document and its fixed-size chunks are compressed
with Zstandard, and the ratio (compressed / raw bytes) must lie in a band.
Short texts compress less, so each length has its own band.
"""

from __future__ import annotations

from bisect import bisect_right

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from textloom.llm.batches import annotate, utf8
from textloom.session import table

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
WINDOW_WORDS = 8
SYMBOLS = b"#*$%&|<>"
LEVEL = 3
CHUNK_BYTES = 4096
# A document is rejected when chunks outside the band hold more than this share of its bytes.
MAX_ODD_SHARE = 0.3
# (shortest length in bytes, least ratio, largest ratio)
BANDS = ((0, 0.45, 1.30), (128, 0.38, 1.00), (256, 0.33, 0.90), (1024, 0.28, 0.78), (8192, 0.25, 0.74), (65536, 0.22, 0.74))

RESULT = T.StructType([
    T.StructField("n_words", T.LongType()),
    T.StructField("word_chars", T.LongType()),
    T.StructField("n_symbols", T.LongType()),
    T.StructField("n_dup_lines", T.LongType()),
    T.StructField("n_repeat_words", T.LongType()),
    T.StructField("base_failed", T.BooleanType()),
    T.StructField("ratio", T.DoubleType()),
    T.StructField("odd_share", T.DoubleType()),
    T.StructField("kept", T.BooleanType()),
])


def repeated_words(words: list[bytes], width: int = WINDOW_WORDS) -> int:
    """Words that lie in a window of ``width`` words found twice or more."""
    n = len(words) - width + 1
    if n < 2:
        return 0
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    windows = np.zeros(n, np.uint64)
    for k in range(width):
        windows = windows * np.uint64(0x9E3779B97F4A7C15) + hashes[k : k + n]
    order = np.argsort(windows)
    same = np.flatnonzero(windows[order[1:]] == windows[order[:-1]])
    if not len(same):
        return 0
    change = np.zeros(len(words) + 1, np.int64)
    starts = np.unique(np.concatenate([order[same], order[same + 1]]))
    change[starts] += 1
    change[starts + width] -= 1
    return int(np.count_nonzero(np.cumsum(change)))


def duplicate_lines(text: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def in_band(compressed: int, raw: int) -> bool:
    _, low, high = BANDS[bisect_right(BANDS, raw, key=lambda b: b[0]) - 1]
    return low * raw <= compressed <= high * raw


def score(text: bytes | None, compress) -> tuple:
    """The values of ``RESULT`` for one text."""
    text = text or b""
    words = text.split()
    in_words = b"".join(words)
    chars = len(in_words) - int(np.count_nonzero(np.frombuffer(in_words, np.uint8) & 0xC0 == 0x80))
    symbols = len(text) - len(text.translate(None, SYMBOLS))
    repeated = repeated_words(words)
    failed = len(words) < MIN_WORDS or 100 * repeated > MAX_REPEATED_PERCENT * len(words)
    size = len(compress(text))
    odd = 0
    for at in range(0, len(text), CHUNK_BYTES):
        chunk = text[at : at + CHUNK_BYTES]
        odd += 0 if in_band(len(compress(chunk)), len(chunk)) else len(chunk)
    ratio, share = (size / len(text), odd / len(text)) if text else (None, None)
    kept = not failed and in_band(size, len(text)) and odd <= MAX_ODD_SHARE * len(text)
    return len(words), chars, symbols, duplicate_lines(text), repeated, failed, ratio, share, kept


def score_quality(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``row`` (the columns of ``docs``, or those in ``keep``) and the quality columns of every document.

    Words are runs of anything but ASCII white space. Null, empty and blank
    texts have no words and are rejected; ``ratio`` is null where there are
    no bytes. Rows are judged alone, so repeated rows get equal results.
    """

    def run(rows: pa.StructArray) -> list[pa.Array]:
        compress = zstandard.ZstdCompressor(level=LEVEL, write_content_size=False).compress
        scored = [score(t, compress) for t in utf8(rows, text)]
        kinds = {T.LongType(): pa.int64(), T.BooleanType(): pa.bool_(), T.DoubleType(): pa.float64()}
        return [pa.array([s[i] for s in scored], kinds[f.dataType]) for i, f in enumerate(RESULT)]

    return annotate(docs, run, RESULT, keep)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality scores and verdict of every document."""
    return score_quality(table(spark, data_dir, "documents"), keep=["doc_id"]).select(F.col("row.doc_id"), *RESULT.names)
