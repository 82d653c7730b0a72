"""Session helpers: input tables and the shared output folder.

Jobs that write tables (checkpoints, feeds, logs, streams) put them under
the shared folder the cluster names in ``spark.checkpoint.dir``. It is
read from the session, never invented here.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet input table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as configured on the session."""
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs that write tables need a shared folder")
    return d.rstrip("/")


_made: set[str] = set()


def output_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    path = f"{shared_dir(spark)}/textloom/{job}/{uuid.uuid4().hex}"
    _made.add(path)
    return path


def discard(spark: SparkSession, path: str) -> None:
    """Remove a folder that ``output_dir`` named in this run, once nothing reads it any more."""
    if path not in _made:
        raise ValueError(f"{path} was not made by this run")
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
    _made.remove(path)


# Has Spark remove a query's shuffle files as soon as the query ends.
CLEAN_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Up to so many folders, a task writes to all of them at once instead of sorting its rows by folder.
OPEN_WRITERS = "spark.sql.maxConcurrentOutputFileWriters"


@contextmanager
def _setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    before = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def materialize(df: DataFrame, job: str, partition_by: Sequence[str] = (), path: str | None = None) -> DataFrame:
    """Write ``df`` once as a Parquet table in the shared folder and read it back.

    This cuts the lineage (a lost executor recomputes nothing upstream),
    computes the input exactly once, and gives the optimizer the table's
    real size for later join decisions. Shuffle files of the write go at
    once, so a job of many steps needs the disk of its largest step. Callers
    that ``discard`` the table later name its ``path``, from ``output_dir``.
    """
    spark = df.sparkSession
    path = path or output_dir(spark, job)
    with _setting(spark, CLEAN_SHUFFLES, "true"):
        df.write.mode("overwrite").partitionBy(*partition_by).parquet(path)
    return spark.read.parquet(path)


def store_epochs(df: DataFrame, path: str) -> DataFrame:
    """Write a training feed with a folder for each ``epoch``, and read it back."""
    with _setting(df.sparkSession, OPEN_WRITERS, "8"):
        return materialize(df, "feed", ["epoch"], path)


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin ``df`` when it has fewer partitions than the cluster has cores.

    Text tables with large rows can arrive in a few row groups; heavy
    per-row work (splitting, tokenizing) then runs on a few cores. Inputs
    that are already split finely are left alone, so no shuffle is added.
    """
    spark = df.sparkSession
    target = min_partitions or spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df
