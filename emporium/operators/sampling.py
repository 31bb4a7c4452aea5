"""Exact-size reproducible sampling without replacement.

``df.sample`` draws each row independently, so its size varies. Here every
row gets a 64-bit hash of (seed, key) that does not depend on partitioning,
and the ``k`` rows with the smallest hashes are kept. ``k`` is large, so a
global sort-and-limit would funnel it through one task; instead the hashes
are bucketed by their top bits, bucket sizes are counted (a small aggregate),
every bucket below the boundary bucket is kept whole and only the boundary
bucket, about ``n / 2**bits`` rows, is ranked.

Rows sharing a key share a hash, so buckets stay balanced only when keys
are (nearly) unique, as customer and product ids are. To sample a table
with repeated keys, sample its distinct keys and join back.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_sample_size(n: int, fraction: float) -> int:
    """``floor(n x fraction)`` computed exactly from the decimal text of ``fraction``."""
    return math.floor(Fraction(str(fraction)) * n)


def sample_exact(df: DataFrame, fraction: float, seed: int, key: str = "id", bucket_bits: int = 16) -> DataFrame:
    """Exactly ``floor(n x fraction)`` distinct rows of ``df``, the same for the same seed and data."""
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must lie in [0, 1]")
    columns = df.columns
    tiebreak = F.xxhash64(*[F.col(c) for c in columns])
    hashed = df.select(
        "*",
        F.xxhash64(F.lit(seed), F.col(key)).alias("_h"),
        tiebreak.alias("_t"),
    ).withColumn("_bucket", F.shiftrightunsigned(F.col("_h"), 64 - bucket_bits))
    sizes = hashed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    total = sizes.agg(F.coalesce(F.sum("_n"), F.lit(0))).first()[0]
    k = exact_sample_size(int(total), fraction)
    cumulative = sizes.select(
        "_bucket",
        "_n",
        F.sum("_n").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, 0)).alias("_upto"),
    )
    # The bucket table has at most 2**bucket_bits rows, so its window is small.
    boundary = cumulative.where(F.col("_upto") >= k).orderBy("_bucket").limit(1).first() if k > 0 else None
    if boundary is None:
        return hashed.where(F.lit(False)).select(*columns)
    b, n_b, upto = boundary["_bucket"], boundary["_n"], boundary["_upto"]
    need = k - (upto - n_b)
    below = hashed.where(F.col("_bucket") < b)
    edge = hashed.where(F.col("_bucket") == b)
    ranked = edge.withColumn(
        "_r", F.row_number().over(Window.partitionBy("_bucket").orderBy("_h", key, "_t"))
    ).where(F.col("_r") <= need)
    return below.select(*columns).unionByName(ranked.select(*columns))
