"""Near-duplicate documents by SimHash fingerprints that differ in a few bits.

1. Every text becomes a 64-bit fingerprint: each bit is the majority vote
   of the hashes of the text's word shingles.
2. Equal fingerprints are collapsed. Fingerprints within ``radius`` bits
   agree exactly on ``PIECES - radius`` of ``PIECES`` bit ranges, so each is
   filed once under every such choice of ranges; all links meet in some
   bucket.
3. Inside a bucket, fingerprints lie as vertical bit planes, 64 to a
   machine word. One carry-save addition updates 64 distances at once, and
   a block is abandoned when all its distances exceed the radius. Only a
   spanning forest of the links found leaves the task.
4. Connected components of the links give the groups.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from textloom.llm.batches import annotate, utf8
from textloom.llm.components import connected_components
from textloom.session import materialize, table

SHINGLE_WORDS = 4
RADIUS = 4
PIECES = 6
SEED = 42
# Fingerprints of one bucket that one tile of the comparison takes from each side.
CELL_ROWS = 8192
# Rows compared in one go, and (row, block) pairs held at once.
CHUNK_ROWS = 1 << 15
CHUNK_PAIRS = 1 << 17

ALL = np.uint64(0xFFFFFFFFFFFFFFFF)


def fingerprint(text: bytes | None, words_per_shingle: int = SHINGLE_WORDS) -> int:
    """The unsigned SimHash of a UTF-8 text; 0 if it has no words."""
    words = (text or b"").lower().split()  # on bytes, both treat ASCII alone
    if not words:
        return 0
    joined = b" ".join(words)
    n = max(1, len(words) - words_per_shingle + 1)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = [0, *ends[: n - 1].tolist()]
    stops = (ends[min(words_per_shingle, len(words)) - 1 :] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in zip(starts, stops)), np.uint64, n)
    votes = np.zeros(64, np.int64)
    for i in range(0, n, 1 << 16):
        part = hashes[i : i + (1 << 16)].astype(">u8").view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > n).tobytes(), "big")


def fingerprints(docs: DataFrame, text: str = "text", keep: list[str] | None = None,
                 words_per_shingle: int = SHINGLE_WORDS) -> DataFrame:
    """``row`` (the columns in ``keep``) and ``fp``, the fingerprint as a signed long, of every document."""

    def run(rows: pa.StructArray) -> list[pa.Array]:
        fps = np.array([fingerprint(t, words_per_shingle) for t in utf8(rows, text)], np.uint64)
        return [pa.array(fps.view(np.int64))]

    return annotate(docs, run, T.StructType([T.StructField("fp", T.LongType())]), keep)


def bit_planes(fps: np.ndarray) -> np.ndarray:
    """Plane ``j`` holds bit ``j`` of 64 fingerprints in each word; the last block is padded."""
    padded = np.zeros(-(-len(fps) // 64) * 64, np.uint64)
    padded[: len(fps)] = fps
    bits = np.unpackbits(padded.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view(np.uint64)


def _beyond(counter: list[np.ndarray], over: np.ndarray, radius: int) -> np.ndarray:
    """Lanes whose bit-sliced count is above ``radius``."""
    above, equal = over.copy(), ~over
    for k in range(len(counter) - 1, -1, -1):
        if radius >> k & 1:
            equal &= counter[k]
        else:
            above |= equal & counter[k]
            equal &= ~counter[k]
    return above


def close_lanes(planes: np.ndarray, queries: np.ndarray, blocks: np.ndarray, lanes: np.ndarray,
                radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Which of the 64 fingerprints in ``blocks[i]`` are within ``radius`` bits of ``queries[i]``.

    ``lanes`` masks the lanes of interest. Returns the pairs that have any
    such lane and their masks.
    """
    alive = np.arange(len(queries))
    counter = [np.zeros(len(queries), np.uint64) for _ in range(max(1, radius.bit_length()))]
    over = np.zeros(len(queries), np.uint64)
    for j in range(0, 64, 2):
        x, y = (planes[k][blocks] ^ (np.uint64(0) - (queries >> np.uint64(k) & np.uint64(1))) for k in (j, j + 1))
        # Full adder: two new bits and the lowest counter bit give a sum and one carry.
        half = x ^ y
        carry = (x & y) | (half & counter[0])
        counter[0] ^= half
        for k in range(1, len(counter)):
            counter[k], carry = counter[k] ^ carry, counter[k] & carry
        over |= carry
        if j % 8 == 6:
            lanes = lanes & ~_beyond(counter, over, radius)
            left = np.flatnonzero(lanes)
            if len(left) < len(lanes):
                alive, queries, blocks, lanes, over = (v[left] for v in (alive, queries, blocks, lanes, over))
                counter = [c[left] for c in counter]
            if not len(left):
                break
    return alive, lanes


def unite(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the sets of ``a[i]`` and ``b[i]``; ``label`` maps each member to its smallest."""
    while True:
        la, lb = label[a], label[b]
        apart = la != lb
        if not apart.any():
            return label
        a, b, la, lb = a[apart], b[apart], la[apart], lb[apart]
        np.minimum.at(label, np.maximum(la, lb), np.minimum(la, lb))
        while True:
            up = label[label]
            if np.array_equal(up, label):
                break
            label = up


def linked(fps: np.ndarray, start: np.ndarray, stop: np.ndarray, radius: int) -> np.ndarray:
    """Labels that join each row ``i`` with all rows in ``[start[i], stop[i])`` within ``radius`` bits."""
    planes = bit_planes(fps)
    label = np.arange(len(fps))
    first = start >> 6
    n_blocks = np.where(stop > start, ((stop - 1) >> 6) - first + 1, 0)
    bounds = np.concatenate([[0], np.cumsum(n_blocks)])
    at = 0
    while at < len(fps):
        to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + CHUNK_PAIRS, "right")) - 1)
        row = np.repeat(np.arange(at, to), n_blocks[at:to])
        block = np.arange(len(row)) - (bounds[row] - bounds[at]) + first[row]
        low = np.maximum(start[row] - block * 64, 0).astype(np.uint64)
        high = np.minimum(stop[row] - block * 64, 64).astype(np.uint64)
        lanes = (ALL << low) & (ALL >> (np.uint64(64) - high))
        found, mask = close_lanes(planes, fps[row], block, lanes, radius)
        for i in range(0, len(found), 1 << 15):
            bits = np.unpackbits(mask[i : i + (1 << 15)].astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            pair, lane = np.nonzero(bits)
            pair = found[i + pair]
            label = unite(label, row[pair], block[pair] * 64 + lane)
        at = to
    return label


def _compare(radius: int):
    """Link the rows of each tile; input is sorted by (tile, side)."""

    def links(tile: np.ndarray, side: np.ndarray, fps: np.ndarray) -> pa.RecordBatch:
        n = len(tile)
        new = np.flatnonzero(np.concatenate([[True], tile[1:] != tile[:-1]]))
        group = np.repeat(np.arange(len(new)), np.diff([*new, n]))
        stop = np.append(new[1:], n)[group]
        targets = np.add.reduceat((side < 2).astype(np.int64), new)[group] + new[group]
        here = np.arange(n) + 1
        label = linked(fps.view(np.uint64), np.where(side == 0, here, np.where(side == 1, targets, stop)), stop, radius)
        moved = np.flatnonzero(label != np.arange(n))
        return pa.RecordBatch.from_arrays([pa.array(fps[moved]), pa.array(fps[label[moved]])], names=["a", "b"])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.empty(0, np.int64)] * 3
        for batch in batches:
            held = [np.concatenate([h, c.to_numpy()]) for h, c in zip(held, batch.columns)]
            if len(held[0]) >= CHUNK_ROWS:
                cut = int(np.searchsorted(held[0], held[0][-1]))  # the last tile may go on
                if cut:
                    yield links(*(h[:cut] for h in held))
                    held = [h[cut:] for h in held]
        if len(held[0]):
            yield links(*held)

    return run


def fingerprint_links(fps: DataFrame, radius: int = RADIUS, pieces: int = PIECES) -> DataFrame:
    """Links ``a``, ``b`` between distinct fingerprints (column ``fp``) that connect all within ``radius`` bits.

    The links are a spanning forest of each tile: every two fingerprints in
    reach are connected, if not directly. More ``pieces`` make smaller
    buckets and more copies of each fingerprint.
    """
    if not 0 <= radius < pieces:
        raise ValueError("pieces must exceed the radius")
    edges = [64 * i // pieces for i in range(pieces + 1)]
    ranges = [(1 << hi) - (1 << lo) for lo, hi in zip(edges, edges[1:])]
    masks = [sum(c) - (1 << 64 if sum(c) >> 63 else 0) for c in combinations(ranges, pieces - radius)]
    filed = fps.select("fp", F.posexplode(F.array(*[F.lit(m).cast("long") for m in masks])).alias("choice", "mask"))
    filed = filed.select("fp", F.xxhash64("choice", F.col("fp").bitwiseAND(F.col("mask"))).alias("bucket"))
    crowded = filed.groupBy("bucket").agg(F.count("*").alias("n")).filter("n > 1")
    cells = F.ceil(F.col("n") / CELL_ROWS)
    tiles = (
        filed.join(crowded, "bucket")
        .select("bucket", "fp", F.pmod(F.xxhash64("fp"), cells).alias("cell"), F.explode(F.sequence(F.lit(0).cast("long"), cells - 1)).alias("other"))
        .select(
            F.xxhash64("bucket", F.least("cell", "other"), F.greatest("cell", "other")).alias("tile"),
            F.when(F.col("cell") == F.col("other"), 0).when(F.col("cell") < F.col("other"), 1).otherwise(2).cast("long").alias("side"),
            "fp",
        )
    )
    return tiles.repartition("tile").sortWithinPartitions("tile", "side").mapInArrow(_compare(radius), "a long, b long")


def near_duplicates(docs: DataFrame, text: str = "text", keep: list[str] | None = None, id_col: str = "doc_id",
                    radius: int = RADIUS, words_per_shingle: int = SHINGLE_WORDS) -> DataFrame:
    """Each document's columns in ``keep``, its ``fingerprint``, ``component_id`` and ``group``.

    ``component_id`` is the smallest ``id_col`` among all documents that
    can be reached over fingerprints at most ``radius`` bits apart. Null,
    empty and blank texts have fingerprint zero, which links like any
    other. Repeated rows stay, in one component. A null id is never the
    smallest; a component of null ids alone has a null ``component_id``.
    ``group`` tells components apart even where ids repeat.
    An empty table gives an empty result.
    """
    keep = [id_col] if keep is None else keep
    prints = materialize(fingerprints(docs, text, list(dict.fromkeys([*keep, id_col])), words_per_shingle), "fingerprints")
    distinct = materialize(prints.groupBy("fp").agg(F.min(f"row.`{id_col}`").alias("least")), "distinct_fingerprints")
    roots = connected_components(fingerprint_links(distinct, radius), "fingerprint_components")
    rooted = distinct.join(roots, F.col("fp") == F.col("node"), "left").select("fp", "least", F.coalesce("root", "fp").alias("root"))
    smallest = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    groups = rooted.select("fp", "root").join(smallest, "root").select("fp", "component_id", F.col("root").alias("group"))
    return prints.join(groups, "fp").select(
        *[F.col(f"row.`{c}`").alias(c) for c in keep],
        F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
        "component_id",
        "group",
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(table(spark, data_dir, "documents"))
