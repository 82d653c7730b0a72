"""Ingest and export of the labelled-post corpus.

* ``ingest_tweets``: read headerless ISO-8859-1 CSV under the fixed
  schema, keep rows with sentiment 0, 2 or 4, quarantine the rest with a
  reason, give every row a key once and store both tables in one pass.
* ``smoke_csv_export``: count the posts and export the first 1,000 rows
  (ascending ids, then the other columns, nulls first) as one CSV with a
  header and a leading 0-based index.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textloom.functions.text import VALID_SENTIMENTS
from textloom.session import output_dir, table
from textloom.sources.csv import read_labeled_csv, write_indexed_csv

TWEET_COLS = ["sentiment", "ids", "date", "flag", "user", "text"]


def quarantine_reason(sentiment: Column) -> Column:
    """Why a row cannot be used: null or unknown sentiment; null when valid."""
    return (
        F.when(sentiment.isNull(), F.lit("null sentiment"))
        .when(~sentiment.isin(*VALID_SENTIMENTS), F.concat(F.lit("unknown sentiment "), sentiment.cast("string")))
    )


def ingest_frame(raw: DataFrame) -> DataFrame:
    """Rows with a stored key and a quarantine reason (null for valid rows).

    ``row_id`` comes from ``monotonically_increasing_id`` and is meant to be
    written once with the rows; it is never recomputed by readers.
    """
    return raw.select(
        F.monotonically_increasing_id().alias("row_id"), *TWEET_COLS, quarantine_reason(F.col("sentiment")).alias("reason")
    )


def ingest_tweets(spark: SparkSession, csv_path: str, out_path: str) -> tuple[DataFrame, DataFrame]:
    """Read the CSV, write valid rows and the quarantine in one pass, read both back."""
    keyed = ingest_frame(read_labeled_csv(spark, csv_path))
    status = F.when(F.col("reason").isNull(), F.lit("valid")).otherwise(F.lit("quarantine"))
    keyed.withColumn("status", status).write.mode("overwrite").partitionBy("status").parquet(out_path)
    stored = spark.read.parquet(out_path)
    valid = stored.filter(F.col("status") == "valid").select("row_id", *TWEET_COLS)
    quarantine = stored.filter(F.col("status") == "quarantine").select("row_id", *TWEET_COLS, "reason")
    return valid, quarantine


def first_rows(df: DataFrame, n: int = 1000) -> DataFrame:
    """The first ``n`` rows by ids, then every other column, nulls first, indexed.

    ``orderBy().limit()`` runs as a per-partition top-n and a merge; the
    index window then covers only those ``n`` rows.
    """
    order = [F.col(c).asc_nulls_first() for c in ["ids", "sentiment", "date", "flag", "user", "text"]]
    top = df.select(*TWEET_COLS).orderBy(*order).limit(n)
    idx = F.row_number().over(Window.orderBy(*order)) - 1
    return top.select(idx.cast("long").alias("index"), *TWEET_COLS)


def smoke_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the posts and export the first 1,000 rows as an indexed CSV."""
    tw = table(spark, data_dir, "tweets")
    total = tw.count()
    rows = first_rows(tw)
    base = output_dir(spark, "smoke_export")
    write_indexed_csv(rows, f"{base}/head_csv")
    spark.createDataFrame([(int(total),)], "input_rows bigint").write.mode("overwrite").parquet(f"{base}/row_count")
    return rows
