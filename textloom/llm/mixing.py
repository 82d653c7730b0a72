"""Mix sources to target token weights by entropy balancing.

Each source gets a target number of words. Among all document rates between
0 and ``MAX_COPIES`` that meet the target, entropy balancing takes those
closest to the neutral rate of 1. The answer is an exponential tilt of the
document's size, ``2 e^(a x) / (1 + e^(a x))``, with one ``a`` for each
source. It is the root of the gradient of a convex dual, found by Newton
steps that run as aggregates over all documents at once. Rates are then
rounded to whole copies so that each source's sum hits its target.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textloom.operators.ordering import prefix_offsets
from textloom.session import materialize, table

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
SHARE_OF_ALL = 1.5
MAX_COPIES = 2
NEWTON_STEPS = 8
# Beyond this tilt, every document of average size has a rate of 0 or MAX_COPIES.
MAX_TILT = 64.0
SEED = "mix"


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE_OF_ALL) -> DataFrame:
    """``s`` (rank), ``source``, ``n_docs``, ``source_size`` and ``target`` of every source.

    ``weights`` repeat over the sources by code point, null last. They share
    ``share`` times all words. A source can't give more than ``MAX_COPIES``
    times its words; what is too much goes to the others by weight. That
    fills all sources to a common level per weight, which is read off the
    running sums in the order in which sources fill up.
    """
    sums = sizes.groupBy("source").agg(F.sum(F.col("size") * F.col("rows")).alias("source_size"), F.sum("rows").alias("n_docs"))
    ranked = sums.withColumn("s", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), ((F.col("s") - 1) % len(weights) + 1).cast("int"))
    limits = ranked.withColumn("w", weight).withColumn("most", MAX_COPIES * F.col("source_size").cast("double"))
    order = Window.orderBy(F.col("most") / F.col("w"), "s")
    every = Window.partitionBy()
    filled = limits.select(
        "*",
        (F.sum("source_size").over(every) * share).alias("budget"),
        F.sum("most").over(order.rowsBetween(Window.unboundedPreceding, 0)).alias("full"),
        (F.sum("w").over(every) - F.sum("w").over(order.rowsBetween(Window.unboundedPreceding, 0))).alias("open"),
    ).withColumn("stops", F.col("full") + F.col("most") / F.col("w") * F.col("open") <= F.col("budget"))
    level = (F.max("budget").over(every) - F.sum(F.when(F.col("stops"), F.col("most")).otherwise(0.0)).over(every)) / F.sum(
        F.when(~F.col("stops"), F.col("w"))
    ).over(every)
    target = F.when(F.col("stops"), F.col("most")).otherwise(F.least("most", F.col("w") * level))
    return filled.select("s", "source", "n_docs", "source_size", target.alias("target"))


def _rate(tilt: Column, x: Column) -> Column:
    return MAX_COPIES / (1 + F.exp(-tilt * x))


def balance(sizes: DataFrame, targets: DataFrame, steps: int = NEWTON_STEPS) -> DataFrame:
    """``s``, ``tilt``: the dual solution for each source of ``sizes`` (``s``, ``size``, ``rows``).

    A step evaluates the expected words of each source and their derivative
    over all documents. It is taken on the log-odds of the expected share,
    which is nearly straight, and halves the bracket instead where it would
    leave it.
    """
    spread = sizes.filter("size > 0").groupBy("s", "size").agg(F.sum("rows").alias("n"))
    state = targets.filter("source_size > 0").select(
        "s",
        (F.col("source_size") / F.col("n_docs")).alias("mean"),
        (F.col("target") / (MAX_COPIES * F.col("source_size"))).alias("wanted"),
        F.lit(0.0).alias("tilt"),
        F.lit(-MAX_TILT).alias("low"),
        F.lit(MAX_TILT).alias("high"),
    )
    log_odds = lambda p: F.log(F.greatest(p, F.lit(1e-12)) / F.greatest(1 - p, F.lit(1e-12)))
    held = ["s", "mean", "wanted", "tilt", "low", "high"]
    for _ in range(steps):
        x = F.col("size") / F.col("mean")
        p = _rate(F.col("tilt"), x) / MAX_COPIES
        words = F.col("n") * F.col("size")
        sums = spread.join(state, "s").groupBy(*held).agg((F.sum(words * p) / F.sum(words)).alias("share"), (F.sum(words * p * (1 - p) * x) / F.sum(words)).alias("slope"))
        low = F.when(F.col("share") < F.col("wanted"), F.col("tilt")).otherwise(F.col("low"))
        high = F.when(F.col("share") < F.col("wanted"), F.col("high")).otherwise(F.col("tilt"))
        step = (log_odds(F.col("share")) - log_odds(F.col("wanted"))) * F.col("share") * (1 - F.col("share")) / F.greatest("slope", F.lit(1e-12))
        newton = F.col("tilt") - step
        state = sums.select("s", "mean", "wanted", F.when((newton > low) & (newton < high), newton).otherwise((low + high) / 2).alias("tilt"), low.alias("low"), high.alias("high"))
    return state.select("s", "mean", "tilt")


def take_rows(docs: DataFrame, text: str, source: str, id_col: str, weights: Sequence[float], share: float) -> DataFrame:
    """``doc``, ``content``, ``size``, ``source_size`` and ``target`` of each different row, how many ``rows`` are equal
    to it, and how many copies of them are ``taken`` together."""
    words = F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")
    rows = docs.select(F.col(id_col).alias("doc"), F.xxhash64(F.struct("*")).alias("content"), F.col(source).alias("source"), words.alias("size"))
    sizes = materialize(rows.groupBy("doc", "content", "source", "size").agg(F.count("*").alias("rows")), "mix_sizes")
    targets = materialize(source_targets(sizes, weights, share), "mix_targets")
    named = targets.select("s", F.col("source").alias("name"))
    numbered = sizes.join(named, F.col("source").eqNullSafe(F.col("name"))).drop("name", "source")
    tilts = materialize(balance(numbered, targets), "mix_tilts")

    known = numbered.join(targets.drop("source", "n_docs"), "s").join(tilts, "s", "left")
    full = F.col("target") >= MAX_COPIES * F.col("source_size")
    rate = F.when(full, F.lit(float(MAX_COPIES))).otherwise(_rate(F.col("tilt"), F.col("size") / F.col("mean")))
    # Each possible copy gets a place in its source's queue: a fair draw over its chance. The queue is served up to the target.
    slots = known.filter("size > 0").withColumn("rate", rate).withColumn("slot", F.explode(F.sequence(F.lit(0), F.lit(MAX_COPIES - 1))))
    chance = F.greatest(F.least(F.col("rate") - F.col("slot"), F.lit(1.0)), F.lit(1e-9))
    draw = (F.conv(F.substring(F.md5(F.concat_ws(":", F.lit(SEED), "doc", "content", "slot")), 1, 12), 16, 10).cast("double") + 1) / float(1 << 48)
    slots = slots.select("doc", "content", "s", "target", "slot", "size", "rows", (draw / chance).alias("place"))
    queued = prefix_offsets(slots, ["place", "doc", "content", "slot"], [F.floor(256 * F.log2(1 + F.col("place")))], ["s"], F.col("size") * F.col("rows"), start="before", total="of_all")
    # Equal rows stand together, but are served one by one: each of which at least half still fits.
    served = F.least("rows", F.floor((F.col("target") - F.col("before")) / F.col("size") + 0.5))
    taken = queued.withColumn("served", served).filter("served > 0").groupBy(F.col("doc").alias("d"), F.col("content").alias("c")).agg(F.sum("served").alias("n"))
    return known.join(taken, F.col("doc").eqNullSafe(F.col("d")) & (F.col("content") == F.col("c")), "left").select(
        "doc", "content", "size", "source_size", "target", "rows", F.when(F.col("size") == 0, F.col("rows")).otherwise(F.coalesce("n", F.lit(0))).alias("taken")
    )


def mix_sources(docs: DataFrame, text: str = "text", source: str = "source", id_col: str = "doc_id",
                weights: Sequence[float] = WEIGHTS, share: float = SHARE_OF_ALL) -> DataFrame:
    """How often the mix takes each document.

    Returns one row for each input row: ``doc`` (its id), ``content`` (a
    hash of all its columns), ``size`` in words, its source's ``source_size``
    and ``target``, and ``copies``. Null, empty and blank texts have size 0
    and one copy. A null source is a source. The copies of rows repeated
    whole differ by one at most. Copies depend on the rows alone, so reruns
    agree.
    """
    taken = take_rows(docs, text, source, id_col, weights, share)
    one_more = (F.col("copy") <= F.col("taken") % F.col("rows")).cast("int")
    return taken.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "rows"))).select(
        "doc", "content", "size", "source_size", "target", (F.floor(F.col("taken") / F.col("rows")) + one_more).cast("int").alias("copies")
    )


def mixed_documents(docs: DataFrame, text: str = "text", source: str = "source", id_col: str = "doc_id",
                    weights: Sequence[float] = WEIGHTS, share: float = SHARE_OF_ALL) -> DataFrame:
    """The mix itself: every row of ``docs`` as often as ``mix_sources`` takes it."""
    taken = take_rows(docs, text, source, id_col, weights, share).filter("taken > 0")
    copies = taken.select("doc", "content", F.floor(F.col("taken") / F.col("rows")).alias("each"), (F.col("taken") % F.col("rows")).alias("rest"))
    copies = materialize(copies, "mix_copies")
    packed = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"), F.xxhash64(F.struct("*")).alias("hash"))
    same = F.col("id").eqNullSafe(F.col("doc")) & (F.col("hash") == F.col("content"))
    mixed = packed.join(copies.filter("each > 0"), same).withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "each"))).select("row.*")
    # In each source, the target can fall within one group of equal rows. One of them stands for those that get a copy more.
    split = copies.filter("rest > 0")
    examples = packed.join(F.broadcast(split), same).groupBy("id", "hash").agg(F.first("row").alias("row"))
    more = split.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "rest")))
    more = more.repartition(docs.sparkSession.sparkContext.defaultParallelism, "copy")
    return mixed.unionByName(more.join(examples, same).select("row.*"))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mix takes from every document."""
    mixed = mix_sources(table(spark, data_dir, "documents"))
    return mixed.select(F.col("doc").alias("doc_id"), "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
