"""Labelled CSV read in blocks, against Spark's reader of whole files."""

from __future__ import annotations

import pytest

from textloom.session import output_dir, table
from textloom.sources.csv import TWEET_SCHEMA, read_labeled_csv, write_labeled_csv

COLS = ["sentiment", "ids", "date", "flag", "user", "text"]


def rows(df):
    return sorted(map(repr, df.collect()))


def whole_files(spark, path):
    """Spark's multi-line reader, one task a file."""
    keep = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    return spark.read.schema(TWEET_SCHEMA).csv(path, encoding="ISO-8859-1", escape='"', multiLine=True, nullValue="\u0001", emptyValue="", **keep)


@pytest.fixture
def small_blocks(spark):
    """Files are cut every 300 bytes."""
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "300")
    yield
    spark.conf.set("spark.sql.files.maxPartitionBytes", before)


# Made-up posts with line ends, quotes and separators in them; some are longer than several blocks.
TEXTS = ["plain", "", None, " spaces ", "NA", 'say ""', '"', "a\nb", "\n", '\n"\n', "x,\r\ny", "caf\xe9\n", "line\n" * 300, '"\n' * 200, "w" * 2000, "end\r"]


def test_one_file_in_many_blocks_equals_the_whole_file_reader(spark, small_blocks):
    posts = [(4 * (i % 2), i, "day\n" if i % 3 else None, "q", f"u{i}", TEXTS[i % len(TEXTS)]) for i in range(150)]
    path = output_dir(spark, "csv")
    write_labeled_csv(spark.createDataFrame(posts, TWEET_SCHEMA).coalesce(1), path)
    got = read_labeled_csv(spark, path)
    assert spark.read.text(path).rdd.getNumPartitions() > 20
    assert rows(got) == rows(whole_files(spark, path)) == rows(spark.createDataFrame(posts, TWEET_SCHEMA))


def test_windows_line_ends_bad_values_and_blank_lines(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(b'4,1,d,q,u,"two\r\nlines"\r\n\r\nx,2,d,q,u,bad label\r\n0,3,d\r\n')
    (tmp_path / "b.csv").write_bytes(b'0,4,d,q,u,"no end of line"')
    (tmp_path / "c.csv").write_bytes(b"")
    got = read_labeled_csv(spark, str(tmp_path)).orderBy("ids").collect()
    assert [(r.sentiment, r.ids, r.text) for r in got] == [(4, 1, "two\r\nlines"), (None, 2, "bad label"), (0, 3, None), (0, 4, "no end of line")]


def test_posts_come_back(spark, sf001, small_blocks):
    posts = table(spark, sf001, "tweets").select(*COLS).limit(400)
    path = output_dir(spark, "csv")
    write_labeled_csv(posts.coalesce(2), path)
    assert rows(read_labeled_csv(spark, path)) == rows(whole_files(spark, path))
