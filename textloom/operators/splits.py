"""Exact, seeded, repeatable holdout splits and per-epoch batch orders.

A holdout of ``ceil(frac * n)`` rows is taken from the front of a hash
order: rows sorted by ``md5('<seed>:<id>')`` as text, then by tie columns.
Two holdouts in a row give validation (first seed) and test (second seed,
over the remainder); the rest is train. ``randomSplit`` cannot be used
because its sizes are only approximate.

The order is computed on a narrow table of ids with their numbers of rows.
The rows themselves move once, to find their rank among the rows of their
id. An id with more than ``HOT_GROUP_ROWS`` rows is ordered by many tasks:
identical rows are collapsed to one with a count, the others are dealt by
the start of their text, and the copies are expanded back at the end.

A job that needs no ranks compares each row's hash with the two hashes at
which the holdouts end. Then no rows move, apart from those of the two ids
that a holdout's end cuts through.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textloom.functions.hashing import hash_key
from textloom.operators.ordering import hash_buckets, prefix_offsets
from textloom.session import materialize

HOT_GROUP_ROWS = 1 << 16


def _clamp(x: Column, lo: Column, hi: Column) -> Column:
    return F.least(F.greatest(x, lo), hi)


def _expand(df: DataFrame, ranges: Column, cols: Sequence[str], hot_rows: int) -> DataFrame:
    """One output row per position of each (split, lo, cnt) range.

    Ranges larger than ``hot_rows`` are cut into pieces that are shuffled
    round-robin before expansion, so one huge group of copies is written
    by many tasks instead of one.
    """
    r = df.select(*cols, F.explode(ranges).alias("_r")).filter(F.col("_r.cnt") > 0)
    r = r.select(*cols, F.col("_r.split").alias("split"), F.col("_r.lo").alias("_lo"),
                 F.col("_r.cnt").alias("_cnt"))
    cold = r.filter(F.col("_cnt") <= hot_rows)
    hot = r.filter(F.col("_cnt") > hot_rows)
    pieces = F.sequence(F.lit(0).cast("long"), F.floor((F.col("_cnt") - 1) / hot_rows).cast("long"))
    hot = (
        hot.select(*cols, "split", "_lo", "_cnt", F.explode(pieces).alias("_p"))
        .select(
            *cols,
            "split",
            (F.col("_lo") + F.col("_p") * hot_rows).alias("_lo"),
            F.least(F.lit(hot_rows).cast("long"), F.col("_cnt") - F.col("_p") * hot_rows).alias("_cnt"),
        )
        .repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    )
    both = cold.unionByName(hot)
    return both.select(
        *cols,
        "split",
        F.explode(F.sequence(F.col("_lo"), F.col("_lo") + F.col("_cnt") - 1)).alias("ord"),
    )


def _place_ids(ids: DataFrame, n_val: int, digits: int) -> DataFrame:
    """Where the rows of each id start in both orders, and how many of them go to val.

    ``ids`` is a stored table of both hash keys and the number of rows.
    """
    val = prefix_offsets(ids, ["_h"], hash_buckets(F.hex("_h"), digits), weight=F.col("_n"), start="_s1", stored=True)
    in_val = _clamp(F.lit(n_val) - F.col("_s1"), F.lit(0).cast("long"), F.col("_n"))
    val = materialize(val.select("_h", "_h2", "_n", "_s1", in_val.alias("_v")), "split_ids")
    rest = F.col("_n") - F.col("_v")
    placed = prefix_offsets(val, ["_h2"], hash_buckets(F.hex("_h2"), digits), weight=rest, start="_s2", stored=True)
    return placed.select("_h", "_n", "_s1", "_v", "_s2")


def exact_split(
    df: DataFrame,
    id_col: str,
    seeds: tuple[int, int],
    tie_cols: Sequence[str] = (),
    val_frac: float = 0.2,
    test_frac: float = 0.15,
    copies: bool = False,
    digits: int = 3,
    hot_rows: int = HOT_GROUP_ROWS,
    hot_bucket_weight: int = HOT_GROUP_ROWS,
    ranked: bool = True,
) -> DataFrame:
    """Add ``split`` ('train', 'val', 'test') and ``ord`` to every row.

    ``ord`` is the 0-based rank inside the split under the order that
    placed the row: the first seed for val, the second for train and test.
    With ``copies=True`` every row is an item, repeated rows included, and
    ``tie_cols`` should name every other column so that only identical rows
    tie. With ``copies=False`` the id column must be a key.

    An id with more than ``hot_bucket_weight`` rows is ordered by many tasks,
    and each of them writes at most ``hot_rows`` copies of a row at a time.

    With ``ranked=False`` the rows get the same ``split`` but no ``ord``. The
    ids are read several times for that, so ``df`` should be a stored table.
    """
    cols = list(df.columns)
    clash = [c for c in cols if c.startswith("_")]
    if clash:
        raise ValueError(f"columns starting with '_' are reserved for the split: {clash}")
    if not ranked:
        out = _split_at_cuts(df, id_col, seeds, tie_cols, val_frac, test_frac, hot_bucket_weight)
        if out is not None:
            return out
    key, key2 = (F.unhex(hash_key(s, F.col(id_col))) for s in seeds)
    ids = df.groupBy(id_col).agg(F.count(F.lit(1)).alias("_n")).select(key.alias("_h"), key2.alias("_h2"), "_n")
    ids = materialize(ids, "split_ids")
    size, largest = ids.agg(F.coalesce(F.sum("_n"), F.lit(0)), F.max("_n")).first()
    n_val = math.ceil(size * val_frac)
    n_test = math.ceil((size - n_val) * test_frac)
    placed = _place_ids(ids, n_val, digits)

    rows = df.withColumn("_h", key)
    ties = [F.col(c) for c in tie_cols]
    hot = None
    if copies and size and largest > hot_bucket_weight:
        placed = materialize(placed, "split_ids")
        hot_ids = F.broadcast(placed.filter(F.col("_n") > hot_bucket_weight))
        hot = _split_hot_ids(rows.join(hot_ids, "_h"), cols, ties, tie_cols, n_test, hot_rows)
        rows = rows.join(hot_ids.select("_h"), "_h", "left_anti")
    rank = F.row_number().over(Window.partitionBy("_h").orderBy(*(ties or [F.col(id_col)]))).cast("long") - 1
    out = rows.withColumn("_i", rank).join(placed, "_h")
    after_val = F.col("_s2") + F.col("_i") - F.col("_v")
    split = F.when(F.col("_i") < F.col("_v"), "val").when(after_val < n_test, "test").otherwise("train")
    place = F.when(F.col("_i") < F.col("_v"), F.col("_s1") + F.col("_i")).when(after_val < n_test, after_val)
    out = out.select(*cols, split.alias("split"), place.otherwise(after_val - n_test).alias("ord"))
    out = out if hot is None else out.unionByName(hot)
    return out if ranked else out.drop("ord")


def _cut(hashes: DataFrame, name: str, place: int, taken: tuple[str, int] = ("", 0)) -> tuple[str, int, int] | None:
    """The hash at ``place`` in the order of hashes, its number of rows, and how many of them come before.

    ``taken`` names a hash of which so many rows do not count. Rows are
    counted by the leading digits of their hash, with more digits each time,
    until one hash is left. There is none if ``place`` is past the last row.
    """
    start = ""
    while True:
        digits = F.substring(name, 1, len(start) + 3).alias("start")
        groups = hashes.filter(F.col(name).startswith(start)).groupBy(digits).agg(
            F.count(F.lit(1)).alias("rows"), F.min(name).alias("first"), F.max(name).alias("last")
        )
        for g in sorted(groups.collect()):
            rows = g["rows"] - (taken[1] if taken[0].startswith(g["start"]) else 0)
            if place < rows:
                break
            place -= rows
        else:
            return None
        if g["first"] == g["last"]:
            return g["first"], g["rows"], place
        start = g["start"]


def _split_at_cuts(df: DataFrame, id_col: str, seeds: tuple[int, int], tie_cols: Sequence[str], val_frac: float,
                   test_frac: float, max_rows: int) -> DataFrame | None:
    """``df`` with ``split``; None if a holdout ends inside an id that has more than ``max_rows`` rows."""
    hashed = df.withColumn("_h", hash_key(seeds[0], F.col(id_col))).withColumn("_h2", hash_key(seeds[1], F.col(id_col)))
    size = df.count()
    n_val = math.ceil(size * val_frac)
    n_test = math.ceil((size - n_val) * test_frac)
    val_end = _cut(hashed, "_h", n_val)
    if val_end is None:
        return df.withColumn("split", F.lit("val"))
    h, h_rows, in_val = val_end
    rest = hashed.filter(F.col("_h") >= h)
    cut_id = rest.filter(F.col("_h") == h).select("_h2").first()[0]
    # Without a row past the test set, every hash comes before its end.
    h2, h2_rows, in_test = _cut(rest, "_h2", n_test, (cut_id, in_val)) or ("g", 0, 0)
    if max(h_rows, h2_rows) > max_rows:
        return None

    on_cut = (F.col("_h") == h) | (F.col("_h2") == h2)
    by_id = Window.partitionBy("_h").orderBy(*[F.col(c) for c in tie_cols or [id_col]])
    rows = hashed.filter(~on_cut).withColumn("_i", F.lit(0)).unionByName(
        hashed.filter(on_cut).withColumn("_i", F.row_number().over(by_id) - 1)
    )
    val = (F.col("_h") < h) | ((F.col("_h") == h) & (F.col("_i") < in_val))
    after_val = F.col("_i") - F.when(F.col("_h") == h, in_val).otherwise(0)
    test = (F.col("_h2") < h2) | ((F.col("_h2") == h2) & (after_val < in_test))
    return rows.select(*df.columns, F.when(val, "val").when(test, "test").otherwise("train").alias("split"))


def _split_hot_ids(rows: DataFrame, cols: Sequence[str], ties: Sequence[Column], tie_cols: Sequence[str], n_test: int,
                   hot_rows: int) -> DataFrame:
    """Split the rows of ids that have too many for one task; ``rows`` holds the places of their ids."""
    base = materialize(rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("_c")), "split_hot_rows")
    texts = [c for c in tie_cols if dict(rows.dtypes)[c] == "string"]
    starts = [F.coalesce(F.substring(F.col(c), 1, 3), F.lit("")) for c in texts[:1]] or [F.lit(0)]
    ranked = prefix_offsets(base, ties, starts, group_cols=["_h"], weight=F.col("_c"), start="_i", stored=True)
    zero = F.lit(0).cast("long")
    in_val = _clamp(F.col("_v") - F.col("_i"), zero, F.col("_c"))
    after_val = F.col("_s2") + F.greatest(F.col("_i") - F.col("_v"), zero)
    in_test = _clamp(F.lit(n_test) - after_val, zero, F.col("_c") - in_val)

    def rng(name: str, lo: Column, cnt: Column) -> Column:
        return F.struct(F.lit(name).alias("split"), lo.cast("long").alias("lo"), cnt.cast("long").alias("cnt"))

    ranges = F.array(
        rng("val", F.col("_s1") + F.col("_i"), in_val),
        rng("test", after_val, in_test),
        rng("train", after_val + in_test - n_test, F.col("_c") - in_val - in_test),
    )
    return _expand(ranked, ranges, cols, hot_rows)


def epoch_order(
    df: DataFrame,
    id_col: str,
    seed: int,
    epochs: int,
    batch_size: int,
    ord_name: str = "ord",
    digits: int = 3,
) -> DataFrame:
    """Reorder rows afresh for each epoch and number batches.

    For epoch ``e`` rows are ordered by ``md5('<seed>:<e>:<id>')`` as text,
    ties by id; ``ord`` is the rank and ``batch_id = ord div batch_size``,
    so the last batch of an epoch holds the remainder. ``id_col`` must be a
    key. Only the ids are sorted, once for each epoch. The rows move once, to
    meet their places, and are repeated after that. ``df`` is read more than
    once, so it should be a stored table.
    """
    e = df.select(id_col, F.explode(F.sequence(F.lit(0), F.lit(epochs - 1))).alias("epoch"))
    e = e.withColumn("_h", F.unhex(hash_key(seed, F.col("epoch"), F.col(id_col))))
    out = prefix_offsets(
        e, [F.col("_h"), F.col(id_col)], hash_buckets(F.hex("_h"), digits),
        group_cols=["epoch"], start=ord_name, total="_n", stored=True,
    ).select(id_col, "epoch", ord_name)
    if len(df.columns) > 1:
        places = out.groupBy(id_col).agg(F.collect_list(F.struct("epoch", ord_name)).alias("_places"))
        out = df.join(places, id_col).select(*df.columns, F.inline("_places"))
    return out.withColumn("batch_id", F.floor(F.col(ord_name) / F.lit(batch_size)).cast("long"))


def batch_plan(split_rows: DataFrame, sizes: dict[str, int]) -> DataFrame:
    """Batches per pass and size of the last batch for each split.

    ``split_rows`` has ``split`` and ``rows``; every split named in
    ``sizes`` gets a row, with 0 batches and a null last batch if empty.
    """
    spark = split_rows.sparkSession
    plan = spark.createDataFrame([(k, int(v)) for k, v in sizes.items()], "split string, batch_size int")
    j = plan.join(split_rows, "split", "left").withColumn("rows", F.coalesce(F.col("rows"), F.lit(0)).cast("long"))
    batches = F.ceil(F.col("rows") / F.col("batch_size")).cast("long")
    return j.select(
        "split",
        "batch_size",
        "rows",
        batches.alias("batches"),
        F.when(F.col("rows") > 0, F.col("rows") - (batches - 1) * F.col("batch_size")).cast("long").alias("last_batch_rows"),
    )
