"""Packing documents of like length into padded training batches.

A batch pads its documents to its bucket's length. The bucket lengths that
waste the fewest tokens over all documents come from dynamic programming over
the histogram of lengths. Batches then fill a token budget inside each bucket.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKETS = 16
#: Padded tokens of a batch.
TOKEN_BUDGET = 65_536
#: A bucket is dealt out over groups of about so many documents, each filled into batches on its own.
GROUP_ROWS = 10_000

#: Lengths up to this count exactly in the histogram; above, each doubling has _STEPS bins (0.5 % wide).
_EXACT = 1024
_STEPS = 128


def token_count(text: Column | str) -> Column:
    """An estimate without a vocabulary; null and blank texts have no tokens.

    Four Latin, Greek or Cyrillic letters count as one token, and so does each digit, sign and
    letter of another script.
    """
    pieces = r"[\p{IsLatin}\p{IsGreek}\p{IsCyrillic}]{1,4}|[^\s\p{IsLatin}\p{IsGreek}\p{IsCyrillic}]"
    return F.coalesce(F.regexp_count(text, F.lit(pieces)), F.lit(0)).cast("long")


def bucket_lengths(lengths: DataFrame, buckets: int = BUCKETS) -> list[tuple[int, int]]:
    """The padded lengths, rising, that minimise padding over the whole column of ``lengths``.

    Each comes with the number of rows in its bucket.

    The histogram has a few thousand bins at most, whatever the number or
    length of documents. An empty column gives no bucket.
    """
    length = F.col(f"`{lengths.columns[0]}`").cast("double")
    bin_ = F.when(length <= _EXACT, length).otherwise(_EXACT + F.floor(F.log2(length / _EXACT) * _STEPS) + 1)
    bins = lengths.groupBy(bin_.alias("bin")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(length).alias("tokens"), F.max(length).alias("longest")
    )
    rows = np.array([tuple(r) for r in bins.orderBy("bin").collect()], float).reshape(-1, 4)
    borders = best_borders(rows[:, 1], rows[:, 2], rows[:, 3], buckets)
    return [(int(rows[b, 3]), int(rows[a + 1 : b + 1, 1].sum())) for a, b in zip([-1, *borders], borders)]


def best_borders(counts: np.ndarray, tokens: np.ndarray, longest: np.ndarray, buckets: int) -> list[int]:
    """Last bin of each bucket, such that padding every bin to its bucket's longest text costs least."""
    size = len(counts)
    n, total = np.r_[0, np.cumsum(counts)], np.r_[0, np.cumsum(tokens)]
    cost = np.r_[0, np.full(size, np.inf)]
    chosen: list[np.ndarray] = []
    for _ in range(min(buckets, size)):
        following, begin = np.r_[0, np.full(size, np.inf)], np.zeros(size + 1, int)
        for end in range(1, size + 1):
            padding = longest[end - 1] * (n[end] - n[:end]) - (total[end] - total[:end])
            begin[end] = np.argmin(cost[:end] + padding)
            following[end] = (cost[:end] + padding)[begin[end]]
        cost = following
        chosen.append(begin)
    borders, end = [], size
    for begin in reversed(chosen):
        if end:
            borders.append(end - 1)
            end = begin[end]
    return borders[::-1]


def pack(
    docs: DataFrame, length: Column | None = None, buckets: int = BUCKETS, token_budget: int = TOKEN_BUDGET
) -> DataFrame:
    """``docs`` with ``n_tokens``, ``bucket``, ``padded_length`` and ``batch``.

    ``length`` is the number of tokens by the vocabulary that training uses; null
    counts as 0. It defaults to the estimate ``token_count`` of ``text``.
    Every row lands in one batch, repeated rows too. A batch holds as many
    documents as fit ``token_budget`` when padded, and one document at least,
    so a text above the budget is a batch of its own. Columns of the new names
    are replaced.
    """
    counted = F.coalesce(length, F.lit(0)).cast("long") if length is not None else token_count("text")
    found = bucket_lengths(docs.select(counted), buckets) or [(0, 0)]
    lengths = F.lit([length for length, _ in found])
    groups = F.lit([max(1, -(-size // GROUP_ROWS)) for _, size in found])
    bucket = sum((F.col("n_tokens") > length).cast("int") for length, _ in found)
    row = F.xxhash64(F.monotonically_increasing_id())
    rows = (
        docs.withColumn("n_tokens", counted)
        .withColumn("bucket", bucket)
        .withColumn("padded_length", lengths[F.col("bucket")].cast("long"))
        .withColumn("batch", F.struct(F.pmod(row, groups[F.col("bucket")]).alias("group"), row.alias("row")))
    )
    place = F.row_number().over(Window.partitionBy("bucket", "batch.group").orderBy("batch.row")) - 1
    capacity = F.greatest(F.floor(F.lit(token_budget) / F.greatest("padded_length", F.lit(1))), F.lit(1))
    return rows.withColumn("batch", F.concat_ws("-", "bucket", "batch.group", F.floor(place / capacity)))
