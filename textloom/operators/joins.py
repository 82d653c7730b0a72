"""Joins with a size-checked broadcast side."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Default row limit for broadcasting a side whose size is checked at run time.
MAX_BROADCAST_ROWS = 2_000_000


def join_checked(big: DataFrame, small: DataFrame, on: Sequence[str] | str, how: str = "inner",
                 max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Join ``big`` with ``small``, broadcasting ``small`` only when it is small.

    ``small`` is counted first (it should be materialized, e.g. a
    checkpoint, so the count is cheap). Up to ``max_rows`` it is broadcast
    and ``big`` is never shuffled or broadcast; beyond that the join is a
    shuffle join on ``on``, where AQE splits skewed keys.
    """
    if small.count() <= max_rows:
        return big.join(F.broadcast(small), on, how)
    return big.join(small, on, how)
