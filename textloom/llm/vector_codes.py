"""Compress vectors to four bytes by product quantization in whole numbers.

Every vector is cut into four parts, and each part is replaced by its
nearest entry of that position's codebook. The codebooks are fitted by
k-means. Between rounds each part keeps its nearest entries in order, a
lower bound of the distance to each, and one outer bound for all the others.
When the codebook moves, the bounds shrink by as much as the entries moved.
Most parts are then known to stay where they are or to go to one of a few
entries, and only those are compared, in exact integers.

The number of entries kept follows from how many were needed in the last
round. The state lies in a written table, so a lost executor repeats the
work of its partitions only.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from textloom.session import discard, materialize, output_dir, table

PARTS = 4
ENTRIES = 256
ROUNDS = 4
SCALE = 1024
# Scaled components are held within +-LIMIT, so that squared distances fit 64 bits.
LIMIT = 1 << 25
# Entries beside the nearest one whose bounds each part keeps at first.
FIRST_BOUNDS = 16
# Numbers that one step of the comparison holds at once.
STEP = 1 << 21
SAFE = 1 + 1e-9


def squared_distances(x: np.ndarray, book: np.ndarray) -> np.ndarray:
    """Exact squared distance of every row of ``x`` to every entry, as int64."""
    most = max(int(np.abs(x).max(initial=0)), int(np.abs(book).max(initial=0)))
    kind = np.float64 if 4 * x.shape[1] * most * most < 1 << 53 else np.int64
    x, book = x.astype(kind), book.astype(kind)
    return ((x * x).sum(1)[:, None] + (book * book).sum(1) - 2 * (x @ book.T)).astype(np.int64)


def round_down(bounds: np.ndarray) -> np.ndarray:
    """``bounds`` as half-precision numbers that are never larger."""
    with np.errstate(over="ignore"):
        half = bounds.astype(np.float16)
    return np.where(half.astype(np.float64) > bounds, np.nextafter(half, np.float16(-np.inf)), half)


def scan(x: np.ndarray, book: np.ndarray, bounds: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Nearest entries in order, lower bounds of the next ones with the outer bound last, and the least distance."""
    d = squared_distances(x, book)
    rows = np.arange(len(x))
    best = d.argmin(1)
    error = d[rows, best]
    d[rows, best] = -1
    listed = min(bounds, len(book) - 1) + 1
    if listed < len(book):
        near = np.argpartition(d, listed, axis=1)[:, : listed + 1]
        near = np.take_along_axis(near, np.take_along_axis(d, near, 1).argsort(1), 1)
    else:
        near = d.argsort(1)
    low = np.full((len(x), listed), np.inf)
    low[:, : near.shape[1] - 1] = np.sqrt(np.take_along_axis(d, near[:, 1:], 1)) / SAFE
    return near[:, :listed].astype(np.uint8), round_down(low), error


def reassign(x: np.ndarray, book: np.ndarray, moved: np.ndarray, near: np.ndarray, low: np.ndarray,
             bounds: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``scan`` after the entries moved by ``moved``, from the lists kept; also the bounds each row had to pass."""
    low = low.astype(np.float64)
    low[:, :-1] -= moved[near[:, 1:]]
    low[:, -1] -= moved.max()
    if near.shape[1] > bounds + 1:
        low = np.concatenate([low[:, :bounds], low[:, bounds:].min(1, keepdims=True)], 1)
        near = near[:, : bounds + 1]
    near = near.copy()
    error = ((x - book[near[:, 0]]) ** 2).sum(1)
    # What lies beyond each place of the list is at least this far.
    beyond = np.minimum.accumulate(low[:, ::-1], 1)[:, ::-1]
    needed = (beyond <= (np.sqrt(error) * SAFE)[:, None]).sum(1)
    low = round_down(low)
    for depth in np.unique(needed):
        rows = np.flatnonzero(needed == depth)
        if depth == near.shape[1]:
            near[rows], low[rows], error[rows] = scan(x[rows], book, near.shape[1] - 1)
        elif depth:
            some = near[rows, : depth + 1]
            d = ((x[rows, None] - book[some]) ** 2).sum(2)
            order = np.lexsort((some, d), axis=1)
            d = np.take_along_axis(d, order, 1)
            near[rows, : depth + 1] = np.take_along_axis(some, order, 1)
            low[rows, :depth] = round_down(np.sqrt(d[:, 1:]) / SAFE)
            error[rows] = d[:, 0]
    return near, low, error, needed


def fitting_bounds(needed: dict[int, int], bounds: int, entries: int) -> int:
    """How many bounds to keep: the least of their cost and that of the full scans that they don't save."""
    total = sum(needed.values())
    return min(range(1, bounds + 1), key=lambda b: b * total + entries * sum(n for depth, n in needed.items() if depth > b), default=bounds)


def _matrix(column: pa.Array, kind: type) -> np.ndarray:
    """A binary column as rows of numbers for each part."""
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), PARTS, -1)


def _binary(values: np.ndarray) -> pa.Array:
    return pa.array([v.tobytes() for v in values], pa.binary())


def _assign(books: np.ndarray, moved: np.ndarray | None, bounds: int):
    """Give every part its nearest entry; ``books`` is (part, entry, component)."""
    step = 1 + STEP // (ENTRIES + (bounds + 2) * books.shape[2])

    def parts(x: np.ndarray, near: np.ndarray | None, low: np.ndarray | None) -> list[np.ndarray]:
        if moved is None:
            found = [(*scan(x[:, p], books[p], bounds), np.zeros(len(x), np.int64)) for p in range(PARTS)]
        else:
            found = [reassign(x[:, p], books[p], moved[p], near[:, p], low[:, p], bounds) for p in range(PARTS)]
        return [np.stack(c, 1) for c in zip(*found)]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, step):
                batch = whole.slice(at, step)
                x = _matrix(batch.column("vector"), np.int32).astype(np.int64)
                kept = [None, None] if moved is None else [_matrix(batch.column("near"), np.uint8), _matrix(batch.column("low"), np.float16)]
                near, low, error, needed = parts(x, *kept)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("row"), batch.column("vector"), _binary(near[:, :, 0]), _binary(near), _binary(low), _binary(needed.astype(np.uint8)), pa.array(error.sum(1))],
                    names=["row", "vector", "code", "near", "low", "needed", "error"])

    return run


def _tally(width: int):
    """Sums and counts of the parts at each entry, and how many parts needed how many bounds."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((PARTS * ENTRIES, width), np.int64)
        counts = np.zeros(PARTS * ENTRIES, np.int64)
        needed = np.zeros(ENTRIES, np.int64)
        for batch in batches:
            if not batch.num_rows:
                continue
            x, code = _matrix(batch.column(0), np.int32), _matrix(batch.column(1), np.uint8)
            slot = (code[:, :, 0] + np.arange(PARTS) * ENTRIES).ravel()
            flat = x.reshape(-1, width)
            counts += np.bincount(slot, minlength=len(counts))
            for c in range(width):
                sums[:, c] += np.bincount(slot, flat[:, c], len(counts)).astype(np.int64)
            needed += np.bincount(_matrix(batch.column(2), np.uint8).ravel(), minlength=ENTRIES)
        used, depths = np.flatnonzero(counts), np.flatnonzero(needed)
        # Negative slots hold the numbers of bounds.
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate([used, -1 - depths])), pa.array(np.concatenate([counts[used], needed[depths]])),
             pa.array([*sums[used], *np.zeros((len(depths), width), np.int64)], pa.list_(pa.int64()))],
            names=["slot", "n", "sums"])

    return run


def whole_vectors(rows: DataFrame, vector: str, width: int) -> DataFrame:
    """``row`` (all columns but the vector) and ``vector``, the scaled components as 32-bit integers."""
    packed = rows.select(F.struct(*[F.col(f"`{c}`") for c in rows.columns if c != vector]).alias("row"), F.col(f"`{vector}`").cast("array<double>").alias("x"))
    schema = T.StructType([packed.schema["row"], T.StructField("vector", T.BinaryType())])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = np.zeros((batch.num_rows, PARTS * width), np.int32)
            lists = batch.column("x")
            sizes = np.diff(lists.offsets.to_numpy())
            row = np.repeat(np.arange(batch.num_rows), sizes)
            place = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            out[row, place] = np.clip(np.floor(lists.flatten().to_numpy(zero_copy_only=False) * SCALE), -LIMIT, LIMIT)
            yield pa.RecordBatch.from_arrays([batch.column("row"), _binary(out)], names=["row", "vector"])

    return packed.mapInArrow(run, schema)


def quantize(rows: DataFrame, vector: str = "embedding", id_col: str = "vec_id", entries: int = ENTRIES,
             rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """Codes of all usable vectors, and the codebooks as an array (part, entry, component).

    The codes are a table of ``row`` (the other columns of ``rows``),
    ``code`` (one byte a part) and ``error`` (squared distance to the
    entries). Components are scaled by ``SCALE`` and rounded down.

    Rows whose vector is null or has a null, NaN or infinite component are
    left out. Codebooks start from the vectors with the smallest ids (a null
    id last, equal ids by their vectors); with fewer vectors they have fewer
    entries. Shorter vectors are filled up with zeros to the length of the
    longest, and that to a multiple of four. Components beyond 32,768 count
    as 32,768. Repeated rows stay. An empty table gives no codes.
    """
    if not 1 <= entries <= ENTRIES:
        raise ValueError("a code has one byte, so a codebook has 1 to 256 entries")
    spark = rows.sparkSession
    x = F.col(f"`{vector}`")
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")))
    kept = rows.filter(x.isNotNull() & finite)
    width = -(-(kept.agg(F.max(F.size(x))).first()[0] or 1) // PARTS) or 1
    whole = whole_vectors(kept, vector, width)
    first = whole.orderBy(F.col(f"row.`{id_col}`").asc_nulls_last(), "vector").limit(entries).select("vector").collect()
    books = np.frombuffer(b"".join(r.vector for r in first) or bytes(4 * PARTS * width), np.int32)
    books = books.reshape(-1, PARTS, width).transpose(1, 0, 2).astype(np.int64)

    path = output_dir(spark, "vector_codes")
    bounds = FIRST_BOUNDS
    schema = T.StructType([*whole.schema, *T._parse_datatype_string("code binary, near binary, low binary, needed binary, error long")])
    state = materialize(whole.mapInArrow(_assign(books, None, bounds), schema), "vector_codes", path=path)
    for done in range(rounds):
        tallied = state.select("vector", "code", "needed").mapInArrow(_tally(width), "slot long, n long, sums array<long>")
        tallied = tallied.groupBy("slot").agg(F.sum("n").alias("n"), F.array(*[F.sum(F.col("sums")[i]) for i in range(width)]).alias("sums")).collect()
        before = books.copy()
        for r in tallied:
            if r.slot >= 0:
                books[r.slot // ENTRIES, r.slot % ENTRIES] = [s // r.n for s in r.sums]
        moved = np.sqrt(((books - before) ** 2).sum(2)) * SAFE
        if done:
            bounds = fitting_bounds({-1 - r.slot: r.n for r in tallied if r.slot < 0}, bounds, books.shape[1])
        old, path = path, output_dir(spark, "vector_codes")
        state = materialize(state.mapInArrow(_assign(books, moved, bounds), schema), "vector_codes", path=path)
        discard(spark, old)
    return state.select("row", "code", "error"), books


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code and error of every usable vector, the error of its label, and a digest of the codebooks."""
    codes, books = quantize(table(spark, data_dir, "embeddings"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    found = codes.select("row.vec_id", F.lower(F.hex("code")).alias("code"), "error", F.col("row.label").alias("label"))
    labels = found.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error"))
    both = found.join(labels, found.label.eqNullSafe(labels.same))
    return both.select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
