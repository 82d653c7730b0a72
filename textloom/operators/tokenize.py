"""Tokenizers: word mode and byte-level BPE.

Both put the start marker 0 and end marker 2 around the body and give an
all-ones attention mask, with no padding or truncation.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from textloom.functions.text import words
from textloom.operators.vocabulary import BOS, EOS, UNK, word_entries


# Largest token table shipped to every task for the word-to-id lookup.
MAX_BROADCAST_TOKENS = 5_000_000
# Pieces of text whose subwords a task remembers, and the longest of them, which bounds its memory.
MAX_KEPT_PIECES = 100_000
MAX_KEPT_CHARS = 64
ENCODED = StructType([StructField(c, ArrayType(IntegerType(), False), False) for c in ("input_ids", "attention_mask")])


def tokenize_words(
    df: DataFrame,
    key_col: str,
    text_col: str,
    vocab: DataFrame,
    keep_cols: Sequence[str] = (),
    lowercase: bool = False,
    max_broadcast_tokens: int = MAX_BROADCAST_TOKENS,
) -> DataFrame:
    """Encode texts to word ids between the markers; unknown words give 3.

    Rows are hash-partitioned by key before words are exploded. The token
    table is counted first: up to ``max_broadcast_tokens`` rows it is
    broadcast, so the lookup is a map-side hash join and the regroup by
    key reuses the partitioning (one shuffle of the texts in all); above
    that it is a shuffle join, where AQE splits hot words. Empty, blank
    and null texts give ``[0, 2]``. ``key_col`` must be unique.
    """
    keep = [c for c in keep_cols if c != key_col]
    text = F.col(text_col)
    if lowercase:
        text = F.lower(text)
    base = df.select(key_col, *keep, text.alias("_text")).repartition(key_col)
    exploded = base.select(key_col, *keep, F.posexplode_outer(words(F.col("_text"))).alias("_pos", "_tok"))
    vocab_words = word_entries(vocab).select(F.col("token").alias("_tok"), F.col("id").alias("_id"))
    if vocab_words.count() <= max_broadcast_tokens:
        vocab_words = F.broadcast(vocab_words)
    joined = exploded.join(vocab_words, "_tok", "left")
    item = F.when(
        F.col("_pos").isNotNull(), F.struct(F.col("_pos"), F.coalesce(F.col("_id"), F.lit(UNK)).alias("_id"))
    )
    grouped = joined.groupBy(key_col, *keep).agg(F.array_sort(F.collect_list(item)).alias("_items"))
    ids = F.concat(
        F.array(F.lit(BOS)), F.transform(F.col("_items"), lambda s: s["_id"].cast("int")), F.array(F.lit(EOS))
    )
    out = grouped.select(key_col, *keep, ids.alias("input_ids"))
    return out.withColumn("attention_mask", F.transform(F.col("input_ids"), lambda _: F.lit(1)))


def look_up_words(df: DataFrame, key_col: str, text_col: str, vocab: DataFrame, keep_cols: Sequence[str] = (),
                  max_shipped_tokens: int = MAX_BROADCAST_TOKENS) -> DataFrame:
    """``tokenize_words`` where the texts are: nothing is shuffled, and each row is encoded by itself.

    The token table is shipped to the tasks. One with more than
    ``max_shipped_tokens`` rows is joined by ``tokenize_words`` instead.
    """
    entries = word_entries(vocab).select("token", F.col("id").cast("int").alias("id"))
    if entries.count() > max_shipped_tokens:
        return tokenize_words(df, key_col, text_col, vocab, keep_cols, max_broadcast_tokens=max_shipped_tokens)
    keep = [c for c in keep_cols if c != key_col]
    base = df.select(key_col, *keep, words(F.col(text_col)).alias("_words"))
    known = entries.toArrow()
    shipped = df.sparkSession.sparkContext.broadcast((known["token"].combine_chunks(), known["id"].combine_chunks()))

    def encode(batches):
        tokens, numbers = shipped.value
        for batch in batches:
            column = batch.column("_words")
            ids = numbers.take(pc.index_in(column.flatten(), value_set=tokens)).fill_null(UNK)
            lists = _between_markers(ids.to_numpy(zero_copy_only=False), column.value_lengths().to_numpy())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *lists], names=[key_col, *keep, *ENCODED.names])

    return base.mapInArrow(encode, StructType([*base.schema.fields[:-1], *ENCODED.fields]))


def _between_markers(ids: np.ndarray, lengths: np.ndarray) -> tuple[pa.Array, pa.Array]:
    """Lists of the given lengths between the markers, from their ids end to end, and all-ones masks."""
    ends = np.cumsum(lengths + 2, dtype=np.int32)
    offsets = np.append(np.int32(0), ends)
    flat, body = np.empty(offsets[-1], dtype=np.int32), np.ones(offsets[-1], dtype=bool)
    for at, marker in ((offsets[:-1], BOS), (ends - 1, EOS)):
        flat[at], body[at] = marker, False
    flat[body] = ids
    return tuple(pa.ListArray.from_arrays(pa.array(offsets), pa.array(x)) for x in (flat, np.ones_like(flat)))


def _bpe_tokenizer(vocab: dict[str, int], merges: list[tuple[str, str]]):
    from tokenizers import Tokenizer, decoders, models, pre_tokenizers

    tok = Tokenizer(models.BPE(vocab=vocab, merges=merges, unk_token="<unk>"))
    tok.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    tok.decoder = decoders.ByteLevel()
    return tok


def _pieces(text: str) -> list[str]:
    """Parts of a text that the byte-level tokenizer encodes independently of each other.

    It never joins a word with the single space after it, so such a text is
    cut before each space. Texts with other white space stay whole.
    """
    parts = text.split(" ")
    if len(parts) == 1 or parts != text.split():
        return [text]
    return [parts[0], *[" " + p for p in parts[1:]]]


class _Pieces(dict):
    """Token ids of the pieces met so far; most words of a corpus repeat."""

    def __init__(self, tokenizer):
        super().__init__()
        self.tokenizer = tokenizer

    def __missing__(self, piece: str) -> list[int]:
        ids = self.tokenizer.encode(piece, add_special_tokens=False).ids
        if len(piece) <= MAX_KEPT_CHARS:
            if len(self) >= MAX_KEPT_PIECES:
                self.clear()
            self[piece] = ids
        return ids


def tokenize_bpe(
    df: DataFrame,
    key_col: str,
    text_col: str,
    vocab: DataFrame,
    merges: DataFrame,
    keep_cols: Sequence[str] = (),
    max_table_rows: int = 2_000_000,
) -> DataFrame:
    """Encode texts with a byte-level BPE vocabulary and ranked merge rules.

    The vocabulary and merges are a model, not data: their row count is
    checked against ``max_table_rows`` before they are shipped to the
    executors. Each Arrow batch of texts is encoded with the installed
    ``tokenizers`` package; a null text encodes as the empty string.
    """
    n_vocab = vocab.count()
    n_merges = merges.count()
    if n_vocab > max_table_rows or n_merges > max_table_rows:
        raise ValueError(f"tokenizer tables too large to ship: {n_vocab} tokens, {n_merges} merges")
    vocab_map = {r["token"]: int(r["id"]) for r in vocab.select("token", "id").collect()}
    merge_list = [(r["left"], r["right"]) for r in merges.orderBy("merge_rank").select("left", "right").collect()]
    sc = df.sparkSession.sparkContext
    shipped = sc.broadcast((vocab_map, merge_list))
    keep = [c for c in keep_cols if c != key_col]
    cols = [key_col, *keep]
    base = df.select(*cols, F.col(text_col).alias("_text"))

    def encode(batches):
        pieces = _Pieces(_bpe_tokenizer(*shipped.value))
        for batch in batches:
            flat, ends = [], [0]
            for text in batch.column("_text").to_pylist():
                for piece in _pieces(text or ""):
                    flat += pieces[piece]
                ends.append(len(flat))
            lists = _between_markers(np.array(flat, dtype=np.int32), np.diff(ends))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *lists], names=[*cols, *ENCODED.names])

    return base.mapInArrow(encode, StructType([*base.schema.fields[:-1], *ENCODED.fields]))
