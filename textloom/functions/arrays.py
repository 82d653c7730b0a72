"""Array column functions for scoring: pooling, predicted class, cross-entropy."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def pool_first_token(hidden: Column) -> Column:
    """The vector at position 0 of a [length, width] hidden state (null if empty)."""
    return F.get(hidden, 0)


def predict_class(logits: Column) -> Column:
    """Index of the largest logit; the first wins a tie. Null for null or empty logits."""
    return (F.array_position(logits, F.array_max(logits)) - 1).cast("int")


def cross_entropy(logits: Column, label: Column) -> Column:
    """Row loss ``logsumexp(z) - z[label]``, computed after subtracting the maximum."""
    m = F.array_max(logits)
    total = F.aggregate(logits, F.lit(0.0), lambda acc, z: acc + F.exp(z - m))
    return m + F.log(total) - F.get(logits, label)
