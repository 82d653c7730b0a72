"""Documents whose sets of word shingles overlap, by a size-aware join.

Sets are joined in two ways, and a boundary of size between them is chosen
by cost.

* *Light* sets list all their subsets as large as the overlap that a link
  needs. Equal subsets prove a link, so each is linked to the smallest set
  with the same subset, and no pairs are formed.
* *Heavy* sets are filed in inverted lists under their rarest shingles: sets
  that overlap enough share at least one of these. Each list is scanned for
  sets that may be close. A sketch decides that: one bit for the parity of
  the shingles in each of 1,024 slots. Two sketches never differ in more
  bits than the sets do in shingles, so no link is lost. Groups with long sets
are scanned once more with finer sketches.

Scans return a spanning forest only. The sets that it connects are then read
once and compared exactly, each with sets that it isn't linked to yet.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from textloom.llm.batches import annotate, utf8
from textloom.llm.components import connected_components
from textloom.llm.simhash import unite
from textloom.session import materialize, table

SHINGLE_WORDS = 3
PERCENT = 90
# Slots in which shingles are counted, to file sets under rare ones.
FREQUENCY_BITS = 16
SKETCH_BITS = 1024
# Sets above this size fill such a sketch, and also have a finer one.
LONG_SET = 2000
FINE_BITS = 1 << 15
# Sets above this size never list subsets, and what an entry of an inverted list costs in subsets.
MOST_LIGHT = 40
LIST_COST = 12
# Sets of one list, and shingles of one group, that a tile of the comparison takes from each side.
CELL_ROWS = 8192
CELL_SHINGLES = 1 << 22
CHUNK_ROWS = 1 << 15
CHUNK_PAIRS = 1 << 16

MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers."""
    h = (h ^ (h >> np.uint64(32))) * MIX[0]
    h = (h ^ (h >> np.uint64(29))) * MIX[1]
    return h ^ (h >> np.uint64(32))


def shingle_set(text: bytes | None) -> np.ndarray:
    """Sorted hashes of the different word shingles of a UTF-8 text; a shorter text is one shingle, a blank one has none."""
    words = (text or b"").lower().split()  # on bytes, both treat ASCII alone
    if not words:
        return np.empty(0, np.uint64)
    digest = xxhash.xxh3_64_intdigest
    if len(words) < SHINGLE_WORDS:
        return np.array([digest(b" ".join(words), 1)], np.uint64)
    h = np.fromiter(map(digest, words), np.uint64, len(words))
    n = len(words) - SHINGLE_WORDS + 1
    return np.unique(mixed(sum(h[i : i + n] * MIX[i] for i in range(SHINGLE_WORDS))))


def needed_overlap(s, t, percent: int = PERCENT):
    """Shingles that sets of sizes ``s`` and ``t`` must share to link."""
    return -(-percent * (s + t) // (100 + percent))


def needed_subsets(n: int, percent: int = PERCENT) -> list[int]:
    """Sizes of the subsets that a set of ``n`` shingles lists to meet all different sets it may link to."""
    partners = range(-(-percent * n // 100), 100 * n // percent + 1)
    return sorted({int(needed_overlap(n, t, percent)) for t in partners} - {n} | ({n} if 100 * n // percent > n else set()))


def subset_keys(hashes: np.ndarray, percent: int = PERCENT) -> np.ndarray:
    """Hashes of those subsets; the last byte of each is the subset's size."""
    n, found = len(hashes), []
    for size in needed_subsets(n, percent):
        left_out = np.array(list(combinations(range(n), n - size)), np.int64).reshape(comb(n, size), n - size)
        keys = mixed(hashes.sum(dtype=np.uint64) - hashes[left_out].sum(1, dtype=np.uint64))
        found.append(keys & ~np.uint64(255) | np.uint64(size))
    return np.concatenate(found) if found else np.empty(0, np.uint64)


def listed_under(n: int, percent: int = PERCENT) -> int:
    """How many of its rarest shingles a set of ``n`` is filed under."""
    return n - -(-percent * n // 100) + 1


def sketch(hashes: np.ndarray, bits: int = SKETCH_BITS) -> bytes:
    """One bit for each slot: whether an odd number of shingles falls into it."""
    odd = np.bincount((hashes % np.uint64(bits)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).tobytes()


def light_boundary(sizes: dict[int, int], percent: int = PERCENT) -> int:
    """The size up to which sets list subsets, where both ways together cost least.

    ``sizes`` counts the sets of each size up to ``MOST_LIGHT``. Sets just
    below the boundary do both, as they may link to larger ones.
    """

    def cost(boundary: int) -> int:
        light = sum(k * sum(comb(n, c) for c in needed_subsets(n, percent)) for n, k in sizes.items() if n <= boundary)
        return light + LIST_COST * sum(k * listed_under(n, percent) for n, k in sizes.items() if 100 * n > percent * boundary)

    return min(range(MOST_LIGHT + 1), key=cost)


def _profile(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Shingles in each slot of their hashes, and texts of each small size as negative slots."""
    slots, sizes = np.zeros(1 << FREQUENCY_BITS, np.int64), np.zeros(MOST_LIGHT + 1, np.int64)
    for batch in batches:
        for text in batch.column(0).to_pylist():
            hashes = shingle_set(text)
            np.add.at(slots, (hashes >> np.uint64(64 - FREQUENCY_BITS)).astype(np.int64), 1)
            if len(hashes) <= MOST_LIGHT:
                sizes[len(hashes)] += 1
    used = np.flatnonzero(slots)
    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([used, -1 - np.arange(len(sizes))])), pa.array(np.concatenate([slots[used], sizes]))], names=["slot", "n"])


def _describe(rarity: np.ndarray, boundary: int, percent: int):
    """Describe each text's set for the join."""

    def run(rows: pa.StructArray) -> list[pa.Array]:
        found = []
        for text in utf8(rows, "text"):
            hashes = shingle_set(text)
            n = len(hashes)
            if not n:
                found.append((None, 0, None, None, None, None))
                continue
            order = rarity[(hashes >> np.uint64(64 - FREQUENCY_BITS)).astype(np.int64)] << np.uint64(57) | hashes >> np.uint64(7)
            rarest = np.sort(order)[: listed_under(n, percent)] if 100 * n > percent * boundary else order[:0]
            subsets = subset_keys(hashes, percent) if n <= boundary else order[:0]
            found.append((xxhash.xxh3_64_intdigest(hashes.tobytes()), n, sketch(hashes), sketch(hashes, FINE_BITS) if n > LONG_SET else None, rarest.view(np.int64), subsets.view(np.int64)))
        ids, sizes, sketches, fine, rarest, subsets = zip(*found) if found else [[]] * 6
        longs = pa.list_(pa.int64())
        ids = pa.array([None if i is None else i - (i >> 63 << 64) for i in ids], pa.int64())
        return [ids, pa.array(sizes, pa.int64()), pa.array(sketches, pa.binary()), pa.array(fine, pa.binary()), pa.array(rarest, longs), pa.array(subsets, longs)]

    return run


def light_links(sets: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Links ``a``, ``b`` that connect all light sets that overlap enough."""
    listed = sets.select("set", "n", F.explode("subsets").alias("subset"))
    least = listed.groupBy("subset").agg(F.min(F.struct("n", "set")).alias("least"), F.count("*").alias("sets")).filter("sets > 1")
    shared = F.col("subset").bitwiseAND(F.lit(255).cast("long"))
    enough = (100 + percent) * shared >= percent * (F.col("n") + F.col("least.n"))
    return listed.join(least, "subset").filter(enough & (F.col("set") != F.col("least.set"))).select(F.col("set").alias("a"), F.col("least.set").alias("b"))


def in_tiles(rows: DataFrame, group: str, cells: Column, *columns: str) -> DataFrame:
    """``rows`` dealt to tiles that together hold every pair of sets in a group, sorted by (tile, side).

    Side 0 is compared with itself, 1 with 2. A group of one cell has one tile.
    """
    dealt = rows.withColumn("cell", F.pmod(F.xxhash64("set"), cells)).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), cells - 1)))
    side = F.when(F.col("cell") == F.col("other"), 0).when(F.col("cell") < F.col("other"), 1).otherwise(2)
    tile = F.xxhash64(group, F.least("cell", "other"), F.greatest("cell", "other"))
    return dealt.select(tile.alias("tile"), side.cast("long").alias("side"), *columns).repartition("tile").sortWithinPartitions("tile", "side")


def may_link(sketches: np.ndarray, n: np.ndarray, a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    """Whether the sizes and sketches of sets ``a[i]`` and ``b[i]`` allow a link."""
    together = n[a] + n[b]
    apart = together - 2 * needed_overlap(n[a], n[b], percent)
    fits = 100 * np.minimum(n[a], n[b]) >= percent * np.maximum(n[a], n[b])
    fits[fits] = np.bitwise_count(sketches[a[fits]] ^ sketches[b[fits]]).sum(1, dtype=np.int64) <= apart[fits]
    return fits


def _scan(percent: int):
    """Connect the sets of each inverted list that may link."""

    def links(tile: np.ndarray, side: np.ndarray, sets: np.ndarray, n: np.ndarray, sketches: np.ndarray) -> pa.RecordBatch:
        new = np.flatnonzero(np.concatenate([[True], tile[1:] != tile[:-1]]))
        group = np.repeat(np.arange(len(new)), np.diff([*new, len(tile)]))
        stop = np.append(new[1:], len(tile))[group]
        targets = np.add.reduceat((side < 2).astype(np.int64), new)[group] + new[group]
        start = np.where(side == 0, np.arange(len(tile)) + 1, np.where(side == 1, targets, stop))
        bounds = np.concatenate([[0], np.cumsum(stop - start)])
        label, at = np.arange(len(tile)), 0
        while at < len(tile):
            to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + CHUNK_PAIRS, "right")) - 1)
            a = np.repeat(np.arange(at, to), (stop - start)[at:to])
            b = np.arange(len(a)) - (bounds[a] - bounds[at]) + start[a]
            apart = label[a] != label[b]
            a, b = a[apart], b[apart]
            close = may_link(sketches, n, a, b, percent)
            label = unite(label, a[close], b[close])
            at = to
        moved = np.flatnonzero(label != np.arange(len(tile)))
        return pa.RecordBatch.from_arrays([pa.array(sets[moved]), pa.array(sets[label[moved]])], names=["a", "b"])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for batch in batches:
            columns = [c.to_numpy() for c in batch.columns[:4]]
            columns.append(np.frombuffer(b"".join(batch.column(4).to_pylist()), np.uint64).reshape(-1, SKETCH_BITS // 64))
            held = [np.concatenate(c) for c in zip(held, columns)] if held else columns
            if len(held[0]) >= CHUNK_ROWS:
                cut = int(np.searchsorted(held[0], held[0][-1]))  # the last tile may go on
                if cut:
                    yield links(*(h[:cut] for h in held))
                    held = [h[cut:] for h in held]
        if held and len(held[0]):
            yield links(*held)

    return run


def heavy_candidates(sets: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Links ``a``, ``b`` that connect all heavy sets that overlap enough, and some more."""
    listed = sets.select("set", F.explode("rarest").alias("shingle"))
    crowded = listed.groupBy("shingle").agg(F.count("*").alias("sets"), F.bit_xor(F.xxhash64("set")).alias("members")).filter("sets > 1")
    # Near copies share most of their lists; of lists with the same members one is enough.
    different = crowded.groupBy("sets", "members").agg(F.min("shingle").alias("shingle"))
    shared = listed.join(different, "shingle").join(sets.select("set", "n", "sketch"), "set")
    tiles = in_tiles(shared, "shingle", F.ceil(F.col("sets") / CELL_ROWS), "set", "n", "sketch")
    return tiles.mapInArrow(_scan(percent), "a long, b long")


def _refine(percent: int):
    """Connect the sets of each group that may still link by their finer sketches."""

    def links(sides: list[int], ids: list[int], sizes: list[int], sketches: list[bytes], fine: list[bytes | None]) -> Iterator[tuple[int, int]]:
        n, coarse = np.array(sizes), np.frombuffer(b"".join(sketches), np.uint64).reshape(-1, SKETCH_BITS // 64)
        finer = np.frombuffer(b"".join(f or bytes(FINE_BITS // 8) for f in fine), np.uint64).reshape(-1, FINE_BITS // 64)
        first = sides.count(1)  # side 1 meets side 2 only
        label = np.arange(len(ids))
        for i in range(first or len(ids)):
            others = np.arange(max(first, i + 1), len(ids))
            others = others[label[others] != label[i]]
            others = others[may_link(coarse, n, np.full(len(others), i), others, percent)]
            if fine[i]:
                both = n[others] > LONG_SET
                others = np.concatenate([others[~both], others[both][may_link(finer, n, np.full(both.sum(), i), others[both], percent)]])
            for j in others:
                if label[i] != label[j]:
                    label[label == label[j]] = label[i]
                    yield ids[i], ids[j]

    return _by_tile(links, 5)


def _by_tile(links, columns: int):
    """Call ``links`` with the side and further columns of each tile's sets, the second of them the set; repeats are left out."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def edges(found: list[tuple[int, int]]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([f[k] for f in found], pa.int64()) for k in (0, 1)], names=["a", "b"])

        current, held, seen = None, [[] for _ in range(columns)], set()
        for batch in batches:
            found = []
            for tile, *row in zip(*(c.to_pylist() for c in batch.columns)):
                if tile != current:
                    found += links(*held)
                    current, held, seen = tile, [[] for _ in range(columns)], set()
                if row[1] not in seen:
                    seen.add(row[1])
                    for column, value in zip(held, row):
                        column.append(value)
            yield edges(found)
        yield edges(list(links(*held)))

    return run


def refined_groups(groups: DataFrame, sets: DataFrame, percent: int = PERCENT) -> DataFrame:
    """``set``, ``n``, ``source`` and ``root`` of the sets in ``groups``, those with long sets parted by the finer sketches."""
    members = groups.unionByName(groups.select(F.col("root").alias("node"), "root").distinct()).withColumnRenamed("node", "set")
    sized = members.join(sets.select("set", "n", "sketch", "fine"), "set")
    long = sized.groupBy("root").agg(F.max("n").alias("most"), F.ceil(F.count("*") / CELL_ROWS).alias("cells")).filter(F.col("most") > LONG_SET)
    parted = in_tiles(sized.join(long, "root"), "root", F.col("cells"), "set", "n", "sketch", "fine").mapInArrow(_refine(percent), "a long, b long")
    others = members.join(long, "root", "left_anti").select(F.col("set").alias("a"), F.col("root").alias("b"))
    roots = connected_components(parted.unionByName(others), "refined_candidates")
    members = roots.unionByName(roots.select(F.col("root").alias("node"), "root").distinct()).withColumnRenamed("node", "set")
    return members.join(sets.select("set", "n", "source"), "set")


def _verify(percent: int):
    """Link the sets of each group that overlap enough, by their texts."""

    def links(sides: list[int], ids: list[int], texts: list[bytes]) -> Iterator[tuple[int, int]]:
        sets = [shingle_set(t) for t in texts]
        sketches = np.frombuffer(b"".join(map(sketch, sets)), np.uint64).reshape(-1, SKETCH_BITS // 64)
        n = np.array([len(s) for s in sets])
        first = sides.count(1)  # side 1 meets side 2 only
        label = np.arange(len(sets))
        for i in range(first or len(sets)):
            others = np.arange(max(first, i + 1), len(sets))
            others = others[label[others] != label[i]]
            for j in others[may_link(sketches, n, np.full(len(others), i), others, percent)]:
                if label[i] != label[j] and len(np.intersect1d(sets[i], sets[j], True)) >= needed_overlap(n[i], n[j], percent):
                    label[label == label[j]] = label[i]
                    yield ids[i], ids[j]

    return _by_tile(links, 3)


def overlapping_documents(docs: DataFrame, text: str = "text", id_col: str = "doc_id", percent: int = PERCENT) -> DataFrame:
    """``id_col``, ``n_shingles`` and ``component_id`` of every document.

    Two documents link if they share at least ``percent`` of all shingles
    that either has. Shingles are of three words, lower-cased in ASCII;
    each counts once. ``component_id`` is the smallest id reachable by
    links, the document's own included.

    A text of one or two words is one shingle. Null, empty and blank texts
    have none and link to nothing, not even each other. Repeated rows stay.
    A null id is never the smallest; documents that have only null ids
    around them have a null ``component_id``. An empty table gives an
    empty result.
    """
    if not 50 <= percent <= 99:
        raise ValueError("percent must be 50 to 99")
    read = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text}`").alias("text"), F.xxhash64(F.col(f"`{text}`")).alias("content"))
    profile = read.select(F.col("text").cast("binary")).mapInArrow(_profile, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).collect()
    rarity = np.zeros(1 << FREQUENCY_BITS, np.uint64)
    for r in profile:
        if r.slot >= 0:
            rarity[r.slot] = r.n.bit_length()
    boundary = light_boundary({-1 - r.slot: r.n for r in profile if r.slot < -1}, percent)
    described = T._parse_datatype_string("set long, n long, sketch binary, fine binary, rarest array<long>, subsets array<long>")
    found = materialize(annotate(read, _describe(rarity, boundary, percent), described, ["id", "content"]), "shingle_sets")
    same = [F.first(c).alias(c) for c in ("n", "sketch", "fine", "rarest", "subsets")]
    sets = found.filter("n > 0").groupBy("set").agg(F.min("row.id").alias("least"), F.min("row").alias("source"), *same)
    sets = materialize(sets, "distinct_shingle_sets")

    groups = connected_components(heavy_candidates(sets, percent), "set_candidates")
    members = refined_groups(groups, sets, percent)
    cells = members.groupBy("root").agg(F.ceil(F.sum("n") / CELL_SHINGLES).alias("cells"))
    members = members.join(cells, "root")
    # One text of each set, found by its id and content.
    same_row = (read.content == members.source.content) & read.id.eqNullSafe(members.source.id)
    texts = read.join(members, same_row).select("root", "cells", "set", F.col("text").cast("binary").alias("text"))
    verified = in_tiles(texts, "root", F.col("cells"), "set", "text").mapInArrow(_verify(percent), "a long, b long")

    roots = connected_components(verified.unionByName(light_links(sets, percent)), "set_components")
    rooted = sets.select("set", "least").join(roots.withColumnRenamed("node", "set"), "set", "left").withColumn("root", F.coalesce("root", "set"))
    smallest = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    linked = rooted.select("set", "root").join(smallest, "root").select("set", "component_id")
    both = found.select("row.id", "set", "n").join(linked, "set", "left")
    return both.select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id"))


def document_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size and group of every document's set of shingles."""
    return overlapping_documents(table(spark, data_dir, "documents"))
