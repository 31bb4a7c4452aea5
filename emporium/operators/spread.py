"""Joins in which one key may hold a large share of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Tasks over which the rows of one key are dealt out.
PARTS = 64


def spread_join(rows: DataFrame, lookup: DataFrame, key: str, by: Sequence[str], how: str = "left") -> DataFrame:
    """``rows`` joined to ``lookup``, which has one row for each ``key``.

    The rows of a key are dealt out over ``PARTS`` tasks by a hash of the
    columns ``by``, so no task gets a best seller's or a reseller's rows alone.
    The lookup is copied only to the parts in which its key occurs. ``how`` is
    ``left`` or ``inner``.
    """
    part = F.pmod(F.xxhash64(*by), F.lit(PARTS)).alias("_part")
    dealt = rows.select("*", part)
    needed = dealt.where(F.col(key).isNotNull()).select(key, "_part").distinct()
    return dealt.join(needed.join(lookup, key), [key, "_part"], how).drop("_part")
