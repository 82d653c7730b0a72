"""Labelled-post CSV: headerless ISO-8859-1 in, indexed CSV with header out.

Quotes are doubled inside quoted fields and backslash has no meaning, so
both directions set ``escape='"'``. Quoted fields may hold newlines. One
large file is still read by many tasks (see ``csv_records``). The texts ``NA`` and
``null`` are kept as text; only an empty unquoted field is null, a quoted
empty field stays an empty string, and blanks around a value are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textloom.operators.ordering import prefix_offsets

TWEET_SCHEMA = "sentiment int, ids long, date string, flag string, user string, text string"
# Read-side marker for an unquoted empty field. An unquoted empty field is
# missing (null); a quoted empty field ("") is an empty string.
_MISSING = "\u0001"


def csv_records(spark: SparkSession, path: str, encoding: str = "ISO-8859-1") -> DataFrame:
    """The records of CSV files as ``record``, with the line ends inside their quotes.

    A task that starts in the middle of a file can't see whether it is inside
    quotes. But quotes come in pairs, so a line starts a record if an even
    number of the file's earlier lines have an odd number of quotes. These
    lines are counted by file block with a prefix sum. Only the lines of
    records that span several are grouped.

    Files follow RFC 4180 in an encoding that extends ASCII: a field with a
    quote or line end is quoted. Lines end in ``\\n`` or ``\\r\\n``; empty
    lines between records are skipped. A quote that is never closed takes the
    rest of its file into one record.
    """
    line = F.col("value") if encoding.upper() == "UTF-8" else F.decode(F.col("value").cast("binary"), encoding)
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place"),  # rises within a block, as one task reads it in order
        line.alias("line"),
    )
    odd = (F.char_length("line") - F.char_length(F.replace("line", F.lit('"'), F.lit("")))) % 2
    lines = prefix_offsets(lines.withColumn("odd", odd), ["place"], [F.col("block")], ["file"], F.col("odd"), "odd_before", "odd_total")
    alone = (F.col("odd_before") % 2 == 0) & (F.col("odd") == 0)
    parts = F.array_sort(F.collect_list(F.struct("block", "place", "line")))
    spanning = (
        lines.filter(~alone).groupBy("file", F.floor(F.col("odd_before") / 2).alias("number"))
        .agg(F.array_join(parts["line"], "\n").alias("record"))
    )
    records = lines.filter(alone).select(F.col("line").alias("record")).unionByName(spanning.select("record"))
    ended = F.when(F.endswith("record", F.lit("\r")), F.expr("left(record, char_length(record) - 1)")).otherwise(F.col("record"))
    return records.select(ended.alias("record")).filter("record != ''")


def read_labeled_csv(
    spark: SparkSession,
    path: str,
    schema: str = TWEET_SCHEMA,
    encoding: str = "ISO-8859-1",
    multi_line: bool = True,
) -> DataFrame:
    """Read headerless CSV under fixed names and types.

    Without ``multi_line`` no field may hold a line end, which saves the
    shuffle that finds where records start.
    """
    options = {
        "header": "false",
        "quote": '"',
        "escape": '"',
        "mode": "PERMISSIVE",
        "nullValue": _MISSING,
        "emptyValue": "",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    }
    if not multi_line:
        return spark.read.schema(schema).options(encoding=encoding, **options).csv(path)
    fields = F.from_csv("record", schema, {"multiLine": "true", "lineSep": "\n", **options})
    return csv_records(spark, path, encoding).select(fields.alias("fields")).select("fields.*")


def write_labeled_csv(df: DataFrame, path: str, encoding: str = "ISO-8859-1") -> None:
    """Write rows as headerless CSV in the labelled-post layout."""
    (
        df.write.mode("overwrite")
        .option("header", "false")
        .option("encoding", encoding)
        .option("quote", '"')
        .option("escape", '"')
        .option("quoteAll", "false")
        .option("emptyValue", '""')
        .option("nullValue", "")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )


def write_indexed_csv(df: DataFrame, path: str, index_col: str = "index", encoding: str = "UTF-8") -> None:
    """Write one CSV file with a header line, the index column first.

    ``df`` must already hold the index column; the rows are few (this is
    the smoke export), so they are written by one task in index order.
    """
    cols = [index_col] + [c for c in df.columns if c != index_col]
    (
        df.select(*cols).coalesce(1).sortWithinPartitions(index_col)
        .write.mode("overwrite")
        .option("header", "true")
        .option("encoding", encoding)
        .option("quote", '"')
        .option("escape", '"')
        .option("emptyValue", '""')
        .option("nullValue", "")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )
