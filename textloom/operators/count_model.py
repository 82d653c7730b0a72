"""A count model that stands in for the masked-LM transformer.

Fitting counts, over clean training chunks, each ordinary token ``w``
(id 4 or more) alone and next to its left and right neighbours inside the
chunk. Scoring a masked position uses

    p(w | l, r) = (p(w | l) + p(w | r) + p(w)) / 3,
    p(w | c)    = (count(c, w) + k) / (total(c) + k V),

with a term of 1/V where a neighbour is missing. Counts are taken from
whole batches of chunks and then added up; scoring joins each labelled
position to the count rows it needs (AQE splits hot contexts such as the
markers).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textloom.operators.masking import IGNORE_LABEL

FIRST_ORDINARY_ID = 4
COUNTS = "kind string, context int, token int, count long"


def _tally(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of each batch of token lists, as rows of ``COUNTS``."""
    for batch in batches:
        ids = batch.column(0)
        tokens = ids.flatten()
        row = np.repeat(np.arange(len(ids)), ids.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
        adjacent = pa.array(row[1:] == row[:-1])
        before, after = tokens[:-1].filter(adjacent), tokens[1:].filter(adjacent)
        for kind, context, token in (("unigram", pa.nulls(len(tokens), pa.int32()), tokens), ("left", before, after), ("right", after, before)):
            seen = pa.table({"context": context, "token": token}).filter(pc.field("token") >= FIRST_ORDINARY_ID)
            n = seen.group_by(["context", "token"], use_threads=False).aggregate([([], "count_all")])
            kinds = pa.repeat(kind, len(n))
            yield from pa.table([kinds, n["context"], n["token"], n["count_all"]], ["kind", "context", "token", "count"]).to_batches()


def fit_counts(chunks: DataFrame, ids_col: str = "input_ids") -> DataFrame:
    """Rows (kind, context, token, count) with a positive count."""
    tallies = chunks.select(F.col(ids_col).cast("array<int>")).mapInArrow(_tally, COUNTS)
    return tallies.groupBy("kind", "context", "token").agg(F.sum("count").alias("count"))


def masked_positions(masked: DataFrame, by: Sequence[str] = ("split",)) -> DataFrame:
    """Labelled positions with their original id and corrupted neighbours."""
    by = list(by)
    z = masked.select(*by, "input_ids", F.posexplode("labels").alias("_pos", "w")).filter(F.col("w") != IGNORE_LABEL)
    n = F.size("input_ids")
    return z.select(
        *by, "w",
        F.when(F.col("_pos") > 0, F.get(F.col("input_ids"), F.col("_pos") - 1)).alias("l"),
        F.when(F.col("_pos") < n - 1, F.get(F.col("input_ids"), F.col("_pos") + 1)).alias("r"),
    )


def score_positions(positions: DataFrame, counts: DataFrame, ks: Sequence[float], vocab_size: int,
                    by: Sequence[str] = ("split",)) -> DataFrame:
    """Positions, mean loss and perplexity per smoothing value and group."""
    by = list(by)
    left = counts.filter(F.col("kind") == "left").select(F.col("context").alias("l"), F.col("token").alias("w"), F.col("count").alias("cl"))
    right = counts.filter(F.col("kind") == "right").select(F.col("context").alias("r"), F.col("token").alias("w"), F.col("count").alias("cr"))
    uni = counts.filter(F.col("kind") == "unigram").select(F.col("token").alias("w"), F.col("count").alias("cu"))
    tl = counts.filter(F.col("kind") == "left").groupBy(F.col("context").alias("l")).agg(F.sum("count").alias("tl"))
    tr = counts.filter(F.col("kind") == "right").groupBy(F.col("context").alias("r")).agg(F.sum("count").alias("tr"))
    tu = uni.agg(F.sum("cu")).first()[0] or 0
    j = (
        positions.join(left, ["l", "w"], "left")
        .join(right, ["r", "w"], "left")
        .join(uni, "w", "left")
        .join(tl, "l", "left")
        .join(tr, "r", "left")
        .withColumn("tu", F.lit(int(tu)).cast("long"))
    )
    j = j.select(
        *by, "l", "r",
        F.coalesce("cl", F.lit(0)).alias("cl"), F.coalesce("cr", F.lit(0)).alias("cr"), F.coalesce("cu", F.lit(0)).alias("cu"),
        F.coalesce("tl", F.lit(0)).alias("tl"), F.coalesce("tr", F.lit(0)).alias("tr"), F.coalesce("tu", F.lit(0)).alias("tu"),
    )
    j = j.withColumn("k", F.explode(F.array(*[F.lit(float(k)) for k in ks])))
    kv = F.col("k") * F.lit(float(vocab_size))
    inv_v = F.lit(1.0 / vocab_size)
    pl = F.when(F.col("l").isNull(), inv_v).otherwise((F.col("cl") + F.col("k")) / (F.col("tl") + kv))
    pr = F.when(F.col("r").isNull(), inv_v).otherwise((F.col("cr") + F.col("k")) / (F.col("tr") + kv))
    pu = (F.col("cu") + F.col("k")) / (F.col("tu") + kv)
    loss = -F.log((pl + pr + pu) / F.lit(3.0))
    g = j.groupBy("k", *by).agg(F.count(F.lit(1)).alias("positions"), F.avg(loss).alias("loss"))
    return g.withColumn("perplexity", F.exp("loss"))


def choose_k(losses: DataFrame) -> DataFrame:
    """Smoothing value with the lowest usable val loss (smallest k on a tie)."""
    val = losses.filter((F.col("split") == "val") & F.col("loss").isNotNull() & ~F.isnan("loss"))
    best = val.agg(F.min_by(F.struct("k", "loss"), F.struct("loss", "k")).alias("_b")).filter(F.col("_b").isNotNull())
    best = best.select(F.col("_b.k").alias("k"), F.col("_b.loss").alias("val_loss"))
    test = losses.filter(F.col("split") == "test").select("k", F.col("loss").alias("test_loss"))
    return best.join(test, "k", "left").select("k", "val_loss", "test_loss", F.exp("test_loss").alias("test_perplexity"))
