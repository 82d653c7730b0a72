"""Repeatable hash keys and uniform draws.

Every order and random choice in the library comes from
``md5('<seed>:<part>:...')`` so results never depend on partitioning,
task retries or the number of executors (``rand(seed)`` does).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296.0


def _as_col(part) -> Column:
    return part if isinstance(part, Column) else F.lit(str(part))


def hash_key(*parts) -> Column:
    """Lower-case hex md5 of the parts joined by ':' (ints, strings or columns)."""
    return F.md5(F.concat_ws(":", *[_as_col(p).cast("string") for p in parts]))


def hex_draw(hex_col: Column, first: int) -> Column:
    """Eight hex digits starting at 1-based ``first``, read as unsigned, over 2^32."""
    return F.conv(F.substring(hex_col, first, 8), 16, 10).cast("double") / F.lit(TWO_POW_32)


def hex_bucket_value(hex_col: Column, first: int = 1) -> Column:
    """Eight hex digits starting at ``first`` as an unsigned integer (long)."""
    return F.conv(F.substring(hex_col, first, 8), 16, 10).cast("long")
