"""Near-duplicate documents by SimHash fingerprints.

A document's fingerprint has a bit set where more than half of its word
shingles' hashes have it set, so documents that share most shingles differ in
few bits. To find the close pairs, the 64 bits are cut into ``max_distance +
2`` parts: two fingerprints that differ in at most ``max_distance`` bits agree
on two whole parts at least. Fingerprints are joined on every pair of parts
and the distance of each candidate pair is verified.

A block with very many fingerprints would yield a quadratic number of pairs.
Its members link through meeting points instead: two fingerprints are at most
``max_distance`` bits apart exactly if some value lies within half that
distance of both. That needs a fixed number of rows per fingerprint and finds
the same components.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporium.operators.components import connected_components
from emporium.session import stored

BITS = 64
SHINGLE_WORDS = 3
MAX_DISTANCE = 2
#: XXH64 seed of the shingle hashes.
SEED = 42
#: Members from which on a block's pairs outnumber its members' meeting points.
CROWDED = 64
_SLICE = 1 << 16


def fingerprint(text: bytes | None, words: int = SHINGLE_WORDS) -> int:
    """SimHash of a UTF-8 text as a signed 64-bit number.

    Words are runs without ASCII white space, A-Z lower-cased. A text with
    fewer than ``words`` words is one shingle; one without words (or null) has
    fingerprint zero.
    """
    tokens = (text or b"").lower().split()
    if not tokens:
        return 0
    if len(tokens) < words:
        shingles, count = iter([b" ".join(tokens)]), 1
    else:
        shingles, count = map(b" ".join, zip(*(tokens[i:] for i in range(words)))), len(tokens) - words + 1
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64, count)
    ones = np.zeros(BITS, np.int64)
    for start in range(0, count, _SLICE):
        part = hashes[start : start + _SLICE].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view(np.int64)[0])


def fingerprints(text: Column | str, words: int = SHINGLE_WORDS) -> Column:
    """Column of fingerprints (``fingerprint`` of each text)."""

    @F.pandas_udf("long")
    def compute(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, words) for t in texts], dtype="int64")

    column = F.col(text) if isinstance(text, str) else text
    return compute(column.cast("binary"))


def near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """``doc_id, fingerprint, component_id``, one row per row of ``docs``.

    Documents link when their fingerprints differ in ``max_distance`` bits or
    fewer (an even number); ``component_id`` is the smallest id reachable over
    such links. Null, empty and blank texts have fingerprint zero and link
    like any other; repeated ids keep a row each; rows without an id take
    their component's smallest id, null if it has none. Other columns of
    ``docs`` are ignored.
    """
    prints = stored(docs.select(F.col(id_column).alias("doc_id"), fingerprints(text_column, words).alias("print")))
    classes = stored(prints.groupBy("print").agg(F.min("doc_id").alias("first_id")))
    components = connected_components(close_prints(classes.select("print"), max_distance))
    labelled = classes.join(components.withColumnRenamed("node", "print"), "print", "left").withColumn(
        "component", F.coalesce("component", "print")
    )
    smallest = labelled.groupBy("component").agg(F.min("first_id").alias("component_id"))
    by_print = labelled.join(smallest, "component").select("print", "component_id")
    return prints.join(by_print, "print").select(
        "doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id"
    )


def deduplicate(docs: DataFrame, words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``docs`` with one row left of each near-duplicate component, that of the smallest ``doc_id``.

    Rows that share an id are one document, of which one row stays. Rows
    without an id all stay, as nothing tells them apart.
    """
    found = near_duplicates(docs, words=words, max_distance=max_distance).where("doc_id is not null")
    first = F.max(F.col("doc_id") == F.col("component_id"))
    ids = stored(found.groupBy("doc_id").agg(first.alias("first"), F.count("*").alias("rows")).where("rows > 1 or not first"))
    repeated = ids.where("first").select("doc_id")
    single = docs.join(ids.select("doc_id"), "doc_id", "left_anti")
    if not repeated.isEmpty():
        single = single.unionByName(docs.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"]))
    return single.select(docs.columns)


def close_prints(prints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Links ``a, b`` that connect all distinct ``print`` values within ``max_distance`` bits.

    In a crowded block, ``b`` may be any value that joins the same component.
    """
    if max_distance % 2:
        raise ValueError("max_distance must be even")
    masks = block_masks(max_distance)
    blocks = prints.select(
        "print", F.posexplode(F.array(*[F.col("print").bitwiseAND(F.lit(m)) for m in masks])).alias("block", "bits")
    )
    sizes = blocks.groupBy("block", "bits").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    shared = stored(blocks.join(sizes, ["block", "bits"]))
    sparse = shared.where(F.col("size") <= CROWDED).select("block", "bits", "print")
    other = sparse.withColumnRenamed("print", "other")
    pairs = (
        sparse.join(other, ["block", "bits"])
        .where(F.col("print") < F.col("other"))
        .where(F.bit_count(F.col("print").bitwiseXOR(F.col("other"))) <= max_distance)
        .select(F.col("print").alias("a"), F.col("other").alias("b"))
    )
    crowded = shared.where(F.col("size") > CROWDED).select("print").distinct()
    return pairs.union(meeting_links(crowded, max_distance // 2)).distinct()


def block_masks(max_distance: int) -> list[int]:
    """Signed 64-bit masks of every pair of the ``max_distance + 2`` parts."""
    edges = np.linspace(0, BITS, max_distance + 3).astype(int)
    parts = [sum(1 << bit for bit in range(low, high)) for low, high in zip(edges, edges[1:])]
    return [_signed(a | b) for a, b in combinations(parts, 2)]


def meeting_links(prints: DataFrame, radius: int) -> DataFrame:
    """Link each print to the smallest print that shares a value within ``radius`` bits of both."""
    flips = [_signed(sum(1 << b for b in bits)) for n in range(radius + 1) for bits in combinations(range(BITS), n)]
    points = prints.select("print", F.explode(F.array(*map(F.lit, flips))).alias("flip")).select(
        "print", F.col("print").bitwiseXOR(F.col("flip")).alias("point")
    )
    heads = points.groupBy("point").agg(F.min("print").alias("head"), F.count(F.lit(1)).alias("size"))
    return (
        points.join(heads.where("size > 1"), "point")
        .where(F.col("print") != F.col("head"))
        .select(F.col("print").alias("a"), F.col("head").alias("b"))
    )


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value
