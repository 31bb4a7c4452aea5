"""Exact duplicates, found by comparing recipes of content-defined chunks.

Each text is cut where a rolling hash of its last bytes hits a pattern, so the
same passage is cut the same way wherever it stands. Every distinct chunk moves
through the cluster once, to verify that no two different chunks share an
identifier. A text is then its recipe, the ordered list of its chunks'
identifiers, and only recipes are compared, however long the texts are.
"""

from __future__ import annotations

import zlib
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from emporium.session import stored

#: Bytes of a chunk: at least, usually beyond that, and at most.
LEAST, USUAL, MOST = 1024, 4096, 32_768
#: Bytes that the rolling hash covers, and bytes hashed at a time.
_WINDOW, _SLICE = 32, 1 << 20
#: Tasks over which the copies of one text are spread.
SPREAD = 256
#: One number for each byte value.
_GEAR = np.array([zlib.crc32(bytes([value])) for value in range(256)], np.uint32)


def exact_duplicates(docs: DataFrame, text: Column | str = "text", id_column: str = "doc_id") -> DataFrame:
    """Every row of ``docs`` without its text, and with the group of equal texts it belongs to.

    ``keep_id`` is the largest id of the group, ``group_size`` its number of
    rows, and ``kept`` is true for the one row that stays. ``text`` can be an
    expression that normalises the texts first. Null counts as the empty text.
    If the row that stays is repeated, one of its copies stays; a row without an
    id stays only if no row of its group has one. Other columns travel along;
    those named like the new ones are replaced.
    """
    texts = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")).cast("binary")
    added = ("keep_id", "group_size", "kept")
    carried = [F.col(f"`{c}`") for c in docs.columns if c != text and c not in added]
    rows = docs.select(F.struct(F.col(id_column).alias("id"), *carried).alias("doc"), texts.alias("text"))
    rows = rows.withColumn("ends", chunk_ends("text"))
    salt = F.pmod(F.monotonically_increasing_id(), F.lit(SPREAD))
    recipes = stored(
        rows.select("doc", recipe(verified_salt(rows)).alias("recipe")).select(
            "doc", "recipe", F.monotonically_increasing_id().alias("row"), salt.alias("salt")
        )
    )
    # Copies of one text meet in two steps, so that no task has to take them all.
    parts = stored(
        recipes.groupBy("recipe", "salt").agg(
            F.max(F.struct("doc.id", "row")).alias("last"), F.count(F.lit(1)).alias("size")
        )
    )
    groups = parts.groupBy("recipe").agg(F.max("last").alias("keep"), F.sum("size").alias("group_size"))
    found = parts.select("recipe", "salt").join(groups, "recipe")
    return recipes.join(found, ["recipe", "salt"]).select(
        *[F.col(f"doc.`{c}`") for c in docs.columns if c != text and c not in added],
        F.col("keep.id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("keep.row")).alias("kept"),
    )


def verified_salt(rows: DataFrame) -> int:
    """The first salt with which all different chunks of ``rows`` have different identifiers.

    Texts made to collide under one salt, as MD5 allows, don't collide under the next.
    """
    for salt in count():
        known = rows.select(F.explode(chunks()).alias("chunk"))
        known = known.select(identifier(F.col("chunk"), salt).alias("id"), "chunk").distinct()
        if known.groupBy("id").count().where("count > 1").isEmpty():
            return salt
    raise AssertionError


def identifier(chunk: Column, salt: int) -> Column:
    """16 bytes that stand for a chunk."""
    return F.unhex(F.md5(F.concat(F.lit(f"{salt}:").cast("binary"), chunk)))


def recipe(salt: int) -> Column:
    """The identifiers of a text's chunks, in order."""
    return F.transform(chunks(), lambda chunk: identifier(chunk, salt))


def chunks() -> Column:
    """The chunks of the binary column ``text`` between the borders ``ends``; an empty text has none."""

    def cut(end: Column, i: Column) -> Column:
        start = F.coalesce(F.get("ends", i - 1), F.lit(0))
        return F.substring("text", start + 1, end - start)

    return F.transform("ends", cut)


@F.arrow_udf(ArrayType(IntegerType()))
def chunk_ends(texts: pa.Array) -> pa.Array:
    """Where each text's chunks end, in bytes."""
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset :][: len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[: offsets[-1]]
    hits = pattern_hits(data, int(offsets[0]))
    ends: list[int] = []
    borders = [0]
    first, last = np.searchsorted(hits, offsets[:-1] + LEAST), np.searchsorted(hits, offsets[1:])
    for start, end, low, high in zip(offsets[:-1].tolist(), offsets[1:].tolist(), first.tolist(), last.tolist()):
        ends += text_borders((hits[low:high] - start).tolist() if low < high else [], end - start)
        borders.append(len(ends))
    return pa.ListArray.from_arrays(pa.array(borders, pa.int32()), pa.array(ends, pa.int32()))


def pattern_hits(data: np.ndarray, start: int = 0) -> np.ndarray:
    """Ends of the 32-byte windows whose rolling hash hits the pattern, from ``start`` on."""
    found = [np.zeros(0, np.int64)]
    for begin in range(start, len(data), _SLICE):
        lead = min(begin - start, _WINDOW - 1)
        rolled = _GEAR[data[begin - lead : begin + _SLICE]]
        for shift in (1, 2, 4, 8, 16):  # sums over 2, 4, 8, 16 and 32 bytes, older ones shifted further
            rolled[shift:] += rolled[:-shift] << np.uint32(shift)
        found.append(np.flatnonzero(rolled[lead:] < 2**32 // USUAL) + begin + 1)
    return np.concatenate(found)


def text_borders(hits: list[int], length: int) -> list[int]:
    """Chunk ends of one text from the hits inside it, keeping to the least and the largest size."""
    ends, start = [], 0
    for hit in [*hits, length]:
        while hit - start > MOST:
            start += MOST
            ends.append(start)
        if hit - start >= LEAST or hit == length > start:
            ends.append(hit)
            start = hit
    return ends
