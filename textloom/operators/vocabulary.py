"""Word-mode vocabulary: build, look up and validate token tables.

Layout of every table: ``<s>`` 0, ``<pad>`` 1, ``</s>`` 2, ``<unk>`` 3,
ordinary tokens from 4, and ``<mask>`` on the largest id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from textloom.functions.text import words
from textloom.operators.ordering import prefix_offsets
from textloom.session import materialize, spread

# Special tokens and their fixed ids; <mask> takes the largest id.
BOS, PAD, EOS, UNK = 0, 1, 2, 3
SPECIALS = [("<s>", BOS), ("<pad>", PAD), ("</s>", EOS), ("<unk>", UNK)]
MASK_TOKEN = "<mask>"
FIRST_WORD_ID = 4


def word_counts(df: DataFrame, text_col: str = "text") -> DataFrame:
    """Occurrences of every word over all rows (repeated texts count each time)."""
    w = spread(df.select(text_col)).select(F.explode(words(F.col(text_col))).alias("token"))
    return w.groupBy("token").agg(F.count(F.lit(1)).alias("count"))


def build_vocabulary(df: DataFrame, text_col: str = "text", prefix_chars: int = 2) -> DataFrame:
    """Token table from a corpus: specials, then words by descending count.

    Ties are broken by token in code-point order. The global numbering is
    a bucketed prefix sum: buckets are (count, first characters of the
    token), which keeps the order while spreading the long tail of rare
    words over many buckets.
    """
    counts = materialize(word_counts(df, text_col), "word_counts")
    numbered = prefix_offsets(
        counts,
        [F.col("count").desc(), F.col("token")],
        [-F.col("count"), F.substring(F.col("token"), 1, prefix_chars)],
        start="_rank",
        total="_distinct",
        stored=True,
    )
    body = numbered.select(
        "token", (F.col("_rank") + FIRST_WORD_ID).cast("int").alias("id"), F.col("count").cast("long")
    )
    spark = df.sparkSession
    specials = spark.createDataFrame(SPECIALS, "token string, id int").withColumn(
        "count", F.lit(None).cast("long")
    )
    n_words = counts.agg(F.count(F.lit(1)).alias("n"))
    mask = n_words.select(
        F.lit(MASK_TOKEN).alias("token"), (F.col("n") + FIRST_WORD_ID).cast("int").alias("id"),
        F.lit(None).cast("long").alias("count"),
    )
    return specials.unionByName(body).unionByName(mask)


def word_entries(vocab: DataFrame) -> DataFrame:
    """Ordinary tokens of a table (ids from 4, below the final <mask> id).

    A built table marks them by a non-null count; for a loaded table the
    largest id is looked up once.
    """
    if "count" in vocab.columns:
        return vocab.filter(F.col("count").isNotNull() & (F.col("id") >= FIRST_WORD_ID)).select("token", "id")
    top = vocab.agg(F.max("id")).first()[0]
    return vocab.filter((F.col("id") >= FIRST_WORD_ID) & (F.col("id") < F.lit(top))).select("token", "id")


def validate_vocabulary(vocab: DataFrame, merges: DataFrame) -> DataFrame:
    """Six checks of a token table and its merge rules, one row each."""
    spark = vocab.sparkSession
    n = vocab.count()
    m = merges.count()
    id_counts = vocab.groupBy("id").agg(F.count(F.lit(1)).alias("_c"))
    v = vocab.join(id_counts, "id", "left")
    ids_bad = v.filter(
        F.col("id").isNull() | (F.col("id") < 0) | (F.col("id") > n - 1) | (F.col("_c") > 1)
    ).count()
    tok_counts = vocab.groupBy("token").agg(F.count(F.lit(1)).alias("_c"))
    tokens_bad = vocab.join(tok_counts, "token", "left").filter(
        F.col("token").isNull() | (F.col("_c") > 1)
    ).count()

    max_id = vocab.agg(F.max("id")).first()[0]
    expected = [(0, "<s>"), (1, "<pad>"), (2, "</s>"), (3, "<unk>"), (max_id, MASK_TOKEN)]
    exp = spark.createDataFrame(expected, "id int, want string")
    got = exp.join(vocab.groupBy("id").agg(F.collect_set("token").alias("have")), "id", "left")
    specials_bad = got.filter(
        F.col("have").isNull() | (F.size("have") != 1) | (F.col("have")[0] != F.col("want"))
    ).count()

    rank_counts = merges.groupBy("merge_rank").agg(F.count(F.lit(1)).alias("_c"))
    ranks_bad = merges.join(rank_counts, "merge_rank", "left").filter(
        F.col("merge_rank").isNull() | (F.col("merge_rank") < 0) | (F.col("merge_rank") > m - 1) | (F.col("_c") > 1)
    ).count()

    known = vocab.select(F.col("token").alias("_t")).filter(F.col("_t").isNotNull()).distinct()
    kl = known.select(F.col("_t").alias("left"), F.lit(1).alias("_lk"))
    kr = known.select(F.col("_t").alias("right"), F.lit(1).alias("_rk"))
    parts_bad = (
        merges.join(kl, "left", "left").join(kr, "right", "left")
        .filter(F.col("_lk").isNull() | F.col("_rk").isNull())
        .count()
    )
    res = merges.withColumn("_t", F.concat(F.col("left"), F.col("right")))
    result_bad = res.join(known, "_t", "left_anti").count()

    rows = [
        ("ids_dense", ids_bad),
        ("tokens_unique", tokens_bad),
        ("specials", specials_bad),
        ("ranks_dense", ranks_bad),
        ("merge_parts_known", parts_bad),
        ("merge_result_known", result_bad),
    ]
    return spark.createDataFrame([(c, f == 0, int(f)) for c, f in rows], "check string, passed boolean, failures bigint")
