"""Global ordinals and prefix sums without a single-task window.

``Window.orderBy`` with no partition sends every row to one task. Splits,
batches and packing all need "the total weight of every earlier row", so
they use a two-level prefix sum instead:

1. Each row gets bucket columns that are monotone in the sort order
   (leading hex digits of a hash key, quantile ranges of an id, a count and a
   token prefix ...). Buckets keep the order and spread the load.
2. A window partitioned by bucket adds the running total inside it.
3. The weight of every bucket is summed from those rows (an aggregate
   whose output is bounded by the number of buckets, not by the data).
4. A running total over that small table gives each bucket's offset,
   joined back to the rows.

The result is exact, deterministic under retries, and every step is a
built-in JVM operator. The bucket table is joined without a hint, so AQE
broadcasts it only when its measured size is under the broadcast limit.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(names) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in names]


# Buckets heavier than this are split further when refining columns are given.
HOT_BUCKET_WEIGHT = 1 << 22
# Largest number of hot buckets shipped to every task as a broadcast table.
MAX_HOT_BUCKETS = 1 << 16


def prefix_offsets(
    df: DataFrame,
    order_cols: Sequence,
    bucket_cols: Sequence[Column],
    group_cols: Sequence[str] = (),
    weight: Column | None = None,
    start: str = "_start",
    total: str = "_total",
    refine_cols: Sequence[Column] = (),
    hot_weight: int = HOT_BUCKET_WEIGHT,
    stored: bool = False,
) -> DataFrame:
    """Add ``start`` (weight of all earlier rows of the group) and ``total``.

    ``order_cols`` must totally order the rows of a group (ties are broken
    arbitrarily but consistently only when they are identical rows).
    ``bucket_cols`` must be monotone non-decreasing in that order.
    ``group_cols`` restart the sum and should have few distinct values
    (splits, epochs): the bucket table has groups x buckets rows.

    ``refine_cols`` (also monotone in the order, after the bucket columns)
    split skewed buckets: bucket weights are aggregated first, and only
    rows of buckets heavier than ``hot_weight`` get the extra bucket
    columns, so one hot key does not sort in a single task while the
    bucket table stays small.

    ``stored`` says that reading ``df`` again is cheap, as for a table in a
    file. The buckets are then summed in a second read, not in a second sort.
    """
    group_cols = list(group_cols)
    w = (weight if weight is not None else F.lit(1)).cast("long")
    bnames = [f"_b{i}" for i in range(len(bucket_cols))]
    b = df.withColumn("_w", w)
    for name, col in zip(bnames, bucket_cols):
        b = b.withColumn(name, col)
    if refine_cols:
        heavy = b.groupBy(*group_cols, *bnames).agg(F.sum("_w").alias("_bw0")).filter(F.col("_bw0") > hot_weight)
        hot = heavy.select(*group_cols, *bnames, F.lit(True).alias("_hot"))
        n_hot = hot.count()
        if n_hot:
            if n_hot <= MAX_HOT_BUCKETS:
                hot = F.broadcast(hot)
            b = b.join(hot, [*group_cols, *bnames], "left")
            extra = [f"_b{len(bnames) + i}" for i in range(len(refine_cols))]
            for name, col in zip(extra, refine_cols):
                b = b.withColumn(name, F.when(F.col("_hot"), col))
            b = b.drop("_hot")
            bnames = bnames + extra

    inside = (
        Window.partitionBy(*group_cols, *bnames)
        .orderBy(*_cols(order_cols))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    rows = b.withColumn("_within", F.coalesce(F.sum("_w").over(inside), F.lit(0)).cast("long"))

    # The bucket totals are read off the windowed rows (the last row's
    # running total plus its own weight): those rows are already partitioned
    # by bucket, so both branches share one exchange (Spark reuses it) and
    # the data is scanned and shuffled once.
    if stored:
        counts = b.groupBy(*group_cols, *bnames).agg(F.sum("_w").alias("_bw"))
    else:
        counts = rows.groupBy(*group_cols, *bnames).agg(F.max(F.col("_within") + F.col("_w")).alias("_bw"))
    by_group = Window.partitionBy(*group_cols) if group_cols else Window.partitionBy()
    before = by_group.orderBy(*bnames).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        *group_cols,
        *bnames,
        F.coalesce(F.sum("_bw").over(before), F.lit(0)).cast("long").alias("_boff"),
        F.sum("_bw").over(by_group).cast("long").alias(total),
    )
    keys = [*group_cols, *bnames]
    off = offsets.select(*[F.col(k).alias(f"_o{i}") for i, k in enumerate(keys)], "_boff", total)
    cond = [rows[k].eqNullSafe(off[f"_o{i}"]) for i, k in enumerate(keys)]
    out = rows.join(off, cond, "inner").drop(*[f"_o{i}" for i in range(len(keys))])
    return out.withColumn(start, F.col("_boff") + F.col("_within")).drop(
        "_boff", "_within", "_w", *bnames
    )


def hash_buckets(hex_col: Column, digits: int = 3) -> list[Column]:
    """Bucket by the leading hex digits of an md5 key (16**digits buckets)."""
    return [F.substring(hex_col, 1, digits)]


def balanced_buckets(df: DataFrame, key: str, buckets: int = 256) -> list[Column]:
    """Ranges of a numeric key that hold about equally many rows of ``df``.

    The bounds are approximate quantiles, so outlying, clustered or sparse
    keys do not fill one bucket. The range of a key is found by bisection.
    """
    shares = [i / buckets for i in range(1, buckets)]
    bounds = sorted(set(df.agg(F.percentile_approx(key, shares)).first()[0] or []))

    def search(lo: int, hi: int) -> Column:
        if lo == hi:
            return F.lit(lo)
        mid = (lo + hi) // 2
        return F.when(F.col(key) <= F.lit(bounds[mid]), search(lo, mid)).otherwise(search(mid + 1, hi))

    return [search(0, len(bounds))]
