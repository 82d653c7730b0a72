"""Stored JSON responses of the daily market-mood index.

A fetch returns the most recent days; later fetches may revise a day.
Only fetches with status 200 whose payload is valid JSON count. Each
record of ``payload.data`` has ``day`` (DD-MM-YYYY), ``score`` (text,
trimmed, a whole number 0-100; '41.0' reads as 41) and ``band``. The
daily table keeps, per day, the record of the latest ``fetched_at``, then
the highest ``fetch_id``; within one payload the last record of a day
wins. The rule is a max over a total order, so loading a fetch twice or
in any order changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PAYLOAD_SCHEMA = "name string, data array<struct<day string, score string, band string>>, meta struct<err string>"
DAILY_COLS = ["day", "score", "band", "fetch_id", "fetched_at"]
DAILY_SCHEMA = "day date, score int, band string, fetch_id bigint, fetched_at timestamp_ntz"


def parse_records(feed: DataFrame) -> DataFrame:
    """One row per record of every usable fetch, with validity flags.

    Columns: fetch_id, fetched_at, pos, day, score, band, usable (the
    fetch counts), readable (the record has a day and a score).
    """
    ok_json = F.try_parse_json(F.col("payload")).isNotNull()
    usable = (F.col("status") == 200) & F.col("payload").isNotNull() & ok_json
    parsed = feed.select(
        "fetch_id", "fetched_at", usable.alias("usable"),
        F.when(usable, F.from_json(F.col("payload"), PAYLOAD_SCHEMA)).alias("_p"),
    )
    recs = parsed.select(
        "fetch_id", "fetched_at", "usable", F.posexplode_outer(F.col("_p.data")).alias("pos", "_r")
    )
    text = F.regexp_replace(F.col("_r.score"), r"^\s+|\s+$", "")
    num = text.try_cast("double")
    whole = num.isNotNull() & (num == F.floor(num)) & (num >= 0) & (num <= 100) & text.rlike(r"^[0-9]+(\.0+)?$")
    day = F.try_to_date(F.col("_r.day"), "dd-MM-yyyy")
    day = F.when(F.col("_r.day").rlike(r"^[0-9]{2}-[0-9]{2}-[0-9]{4}$"), day)
    return recs.select(
        "fetch_id", "fetched_at", "usable", "pos",
        day.alias("day"), F.when(whole, num.cast("int")).alias("score"), F.col("_r.band").alias("band"),
        (F.col("_r").isNotNull() & day.isNotNull() & whole).alias("readable"),
    )


def daily_from_records(recs: DataFrame) -> DataFrame:
    """Winning record per day among readable records of usable fetches."""
    good = recs.filter(F.col("usable") & F.col("readable"))
    best = good.groupBy("day").agg(
        F.max_by(
            F.struct("score", "band", "fetch_id", "fetched_at"),
            F.struct("fetched_at", "fetch_id", "pos"),
        ).alias("_w")
    )
    return best.select("day", "_w.score", "_w.band", "_w.fetch_id", "_w.fetched_at")


def load_counts(feed: DataFrame, recs: DataFrame) -> DataFrame:
    """Skipped fetches and dropped records of one load, as one row."""
    skipped = recs.filter(~F.col("usable")).select("fetch_id").distinct().count()
    dropped = recs.filter(F.col("usable") & F.col("pos").isNotNull() & ~F.col("readable")).count()
    spark = feed.sparkSession
    return spark.createDataFrame([(int(skipped), int(dropped))], "skipped_fetches bigint, dropped_records bigint")


def upsert_daily(current: DataFrame | None, incoming: DataFrame) -> DataFrame:
    """Merge new daily rows into a daily table keyed by day.

    The newest fetch of a day wins (fetched_at, then fetch_id); rows of
    the same fetch are identical, so replays are no-ops.
    """
    rows = incoming.select(*DAILY_COLS)
    if current is not None:
        rows = current.select(*DAILY_COLS).unionByName(rows)
    best = rows.groupBy("day").agg(
        F.max_by(F.struct("score", "band", "fetch_id", "fetched_at"), F.struct("fetched_at", "fetch_id")).alias("_w")
    )
    return best.select("day", "_w.score", "_w.band", "_w.fetch_id", "_w.fetched_at")
