"""Text features from an encoder that the caller supplies.

An encoder is a function of two integer matrices, token ids and attention
mask (rows x positions), that returns a hidden vector for each position
(rows x positions x width). It runs on slices of Arrow batches inside the
tasks; the vector at the first position stands for the text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

Encoder = Callable[[np.ndarray, np.ndarray], np.ndarray]
WIDTH = 64
# Rows given to an encoder at a time, which bounds the hidden vectors in memory.
ROWS_PER_CALL = 32


def encode_first_token(rows: DataFrame, encoder: Encoder, key_col: str, ids_col: str = "input_ids",
                       mask_col: str = "attention_mask") -> DataFrame:
    """``key_col`` and ``features``: the hidden vector at the first position of each row.

    All rows must have the same number of positions. Rows of similar length
    are given to the encoder together, so that it can leave out padding.
    """
    rows = rows.select(key_col, ids_col, mask_col)
    schema = StructType([rows.schema[key_col], StructField("features", ArrayType(DoubleType()))])

    def matrix(column: pa.Array) -> np.ndarray:
        return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)

    def encode(batches):
        for whole in batches:
            attended = matrix(whole.column(2)).sum(axis=1) if whole.num_rows else []
            whole = whole.take(pa.array(np.argsort(attended, kind="stable")))
            for start in range(0, whole.num_rows, ROWS_PER_CALL):
                batch = whole.slice(start, ROWS_PER_CALL)
                first = encoder(matrix(batch.column(1)), matrix(batch.column(2)))[:, 0, :]
                features = pa.array(list(first.astype(np.float64)), type=pa.list_(pa.float64()))
                yield pa.RecordBatch.from_arrays([batch.column(0), features], names=schema.names)

    return rows.mapInArrow(encode, schema)


def token_vector(token: int) -> np.ndarray:
    """Fixed vector of a token id: uniform draws from -0.5 to 0.5 by the md5 of '<token>:<position>'."""
    draws = [int(hashlib.md5(f"{token}:{j}".encode()).hexdigest()[:8], 16) for j in range(WIDTH)]
    return np.array(draws) / 2.0**32 - 0.5


_vectors: dict[int, np.ndarray] = {}


def hashed_attention(ids: np.ndarray, mask: np.ndarray) -> np.ndarray:
    """One attention layer over fixed token vectors; masked positions get no weight.

    Positions after the last attended one add nothing. Where they all hold
    one padding token, their hidden vectors are equal too, so one is computed.
    """
    attended = np.flatnonzero((mask == 1).any(axis=0))
    end = int(attended[-1]) + 1 if len(attended) else 0
    width = ids.shape[1]
    if end < width and (ids[:, end:] == ids[0, end]).all():
        ids = ids[:, : end + 1]
    tokens, at = np.unique(ids, return_inverse=True)
    for t in tokens.tolist():
        if t not in _vectors:
            _vectors[t] = token_vector(t)
    e = np.stack([_vectors[t] for t in tokens.tolist()])[at.reshape(ids.shape)]
    keys = e[:, :end]
    weights = np.exp(e @ keys.transpose(0, 2, 1) / 8.0) * (mask[:, :end] == 1)[:, None, :]
    hidden = (weights @ keys) / weights.sum(axis=2, keepdims=True)
    return hidden[:, np.minimum(np.arange(width), hidden.shape[1] - 1)]
