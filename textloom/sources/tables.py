"""Stored tables shared by the stages: vocabularies, run ids, metric logs, run registry."""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def save_vocabulary(vocab: DataFrame, path: str) -> None:
    """Write a token table (token, id[, count]) as Parquet, replacing the old one."""
    vocab.write.mode("overwrite").parquet(path)


def load_vocabulary(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored token table."""
    return spark.read.parquet(path)


def new_run_id(host: str, when: dt.datetime | None = None) -> str:
    """Run id made of the start time and host, e.g. ``May01_13-57-14_ip-10-0-2-17``."""
    t = when or dt.datetime.now()
    return f"{t.strftime('%b%d_%H-%M-%S')}_{host}"


def read_store(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A stored table under its schema; without rows before its first write."""
    empty = spark.createDataFrame([], schema)
    try:
        return spark.read.schema(schema).parquet(path).select(*empty.columns)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return empty


def replace_partitions(rows: DataFrame, path: str, *keys: str) -> None:
    """Write ``rows`` by ``keys``; only the stored partitions that they touch are replaced.

    Writing the same rows again changes nothing, and other partitions stay.
    """
    (
        rows.hint("rebalance", *keys).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*keys)
        .parquet(path)
    )


SERIES_SCHEMA = "run_id string, model string, tag string, epoch int, step bigint, value double"
REGISTRY_SCHEMA = (
    "run_id string, stage string, params map<string,string>, host string, test_batches bigint, test_loss double, "
    "test_accuracy double"
)


def log_scalars(series: DataFrame, path: str) -> DataFrame:
    """Put (run_id, model, tag, epoch, step, value) points in a table by model and run; returns the table."""
    replace_partitions(series, path, "model", "run_id")
    return read_store(series.sparkSession, path, SERIES_SCHEMA)


def log_run(rows: DataFrame, path: str) -> DataFrame:
    """Put one registry row per run (hyperparameters, host, test metrics) in a table; returns the table."""
    replace_partitions(rows, path, "run_id")
    return read_store(rows.sparkSession, path, REGISTRY_SCHEMA)
