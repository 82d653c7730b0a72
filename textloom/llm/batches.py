"""Run a Python function over whole rows in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def annotate(docs: DataFrame, fn: Callable[[pa.StructArray], Sequence[pa.Array]], result: T.StructType,
             keep: Sequence[str] | None = None) -> DataFrame:
    """``docs`` with the columns that ``fn`` computes from each batch of rows.

    The input row travels as one struct, returned as column ``row`` beside
    the ``result`` columns, so no name in ``docs`` can clash with them.
    ``keep`` limits ``row`` to the named columns; a text that is read but
    not kept is not sent back.
    """
    kept = docs.columns if keep is None else list(keep)
    schema = T.StructType([T.StructField("row", docs.select(*[F.col(f"`{c}`") for c in kept]).schema), *result])
    names = [f.name for f in schema]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column(0)
            back = rows if keep is None else pa.StructArray.from_arrays([rows.field(c) for c in kept], names=kept)
            yield pa.RecordBatch.from_arrays([back, *fn(rows)], names=names)

    return docs.select(F.struct("*").alias("row")).mapInArrow(run, schema)


def utf8(rows: pa.StructArray, column: str) -> list[bytes | None]:
    """The values of a string column as UTF-8 bytes."""
    return rows.field(column).cast(pa.binary()).to_pylist()
