"""Hard negatives for contrastive training, mined by the threshold algorithm.

An anchor's positives are its best matches with its own label. The negatives of
each positive are the best matches with other labels whose score lies in a
window below the positive's: close enough to be hard, far enough to be wrong.

The rows are dealt into blocks. Each block keeps one sorted list of its rows
per dimension, and an anchor reads the lists from the end that its own sign in
that dimension favours. Every row met is scored in full. A row not met yet
can't beat the sum over the places reached in the lists, so the search ends
once that threshold falls strictly below what each window still needs. Every
block's best rows then compete for the final ranks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emporium.llm.vectors import is_finite
from emporium.session import stored

POSITIVES, NEGATIVES = 5, 10
#: Vectors become whole numbers: floor(SCALE * x).
SCALE = 256
#: A negative's score in per cent of its positive's: at least and at most.
LEAST, MOST = 30, 90
#: Numbers in a block of rows, and anchors that search one copy of it.
BLOCK_VALUES, BLOCK_ANCHORS = 4_000_000, 50_000
#: Places read in each list before the first stop test; each further step reads three times as many as before.
FIRST_STEP = 16

_ANY = 2**62
_ASKED = "array<struct<positive_id:long,least:long,most:long>>"
_FOUND = "anchor_id long, positive_id long, vec_id long, score long"


def mine(anchors: DataFrame, data: DataFrame, positives: int = POSITIVES, negatives: int = NEGATIVES) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    Both inputs have ``vec_id``, ``embedding`` and ``label``; other columns are
    ignored. Scores are inner products of the whole-number vectors, and ties go
    to the smaller ``vec_id``. No row matches an anchor with its own id. Rows
    with a null id or label, or whose vector is null, empty or holds null or
    non-finite numbers, take no part. Rows that share an id count as one, the
    one with the greatest vector. All vectors have one length.
    """
    anchors, data = stored(_whole(anchors)), stored(_whole(data))
    everything = F.array(F.struct(F.lit(None), F.lit(-_ANY), F.lit(_ANY))).cast(_ASKED)
    near = stored(_search(anchors.withColumn("windows", everything), data, positives, same_label=True))
    score = F.col("score")
    # Below zero, the window's lower limit lies above its upper one.
    least, most = F.expr(f"({LEAST} * score + 99) div 100"), F.expr(f"({MOST} * score) div 100")
    windows = near.where(score >= 0).groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_list(F.struct(F.col("vec_id").alias("positive_id"), least.alias("least"), most.alias("most")))
        .cast(_ASKED)
        .alias("windows")
    )
    found = _search(anchors.join(windows, "vec_id"), data, negatives, same_label=False)
    return found.withColumnsRenamed({"vec_id": "negative_id", "score": "negative_score"}).join(
        near.select("anchor_id", F.col("vec_id").alias("positive_id"), score.alias("positive_score")),
        ["anchor_id", "positive_id"],
    ).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def _whole(rows: DataFrame) -> DataFrame:
    known = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & is_finite("embedding"))
    whole = F.transform("embedding", lambda x: F.floor(SCALE * x.cast("double")).cast("long"))
    greatest = F.max(F.struct(whole.alias("v"), F.col("label").cast("string").alias("label")))
    return known.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(greatest.alias("row")).select(
        "vec_id", "row.label", "row.v"
    )


def _search(anchors: DataFrame, data: DataFrame, k: int, same_label: bool) -> DataFrame:
    """The ``k`` best rows in each window of each anchor, with their ``rank``."""
    size = data.agg(F.sum(F.size("v")).alias("values"), F.count(F.lit(1)).alias("rows")).first()
    tasks = data.sparkSession.sparkContext.defaultParallelism
    blocks = max(1, min(size["rows"], tasks), (size["values"] or 0) // BLOCK_VALUES)
    copies = max(1, anchors.count() // BLOCK_ANCHORS)
    # Each task gets a block of the data first, and then the anchors that search it.
    block, copy = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)), F.pmod(F.xxhash64("vec_id"), F.lit(copies))
    kept = data.select("*", F.lit(None).cast(_ASKED).alias("windows"), block.alias("block"), _each(copies).alias("copy"))
    asking = anchors.select("vec_id", "label", "v", "windows", _each(blocks).alias("block"), copy.alias("copy"))
    dealt = kept.union(asking).withColumn("task", (F.col("copy") * blocks + F.col("block")).cast("int"))
    dealt = dealt.repartitionById(blocks * copies, "task").sortWithinPartitions(F.col("windows").isNotNull())

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts, lists = [], None
        for batch in batches:
            asks = batch["windows"].notna().to_numpy()
            if not asks.all():
                parts.append(batch.loc[~asks, ["vec_id", "label", "v"]])
            if asks.any() and parts:
                lists, parts = SortedLists(pd.concat(parts)), []
            if asks.any() and lists:
                found = [
                    (row.vec_id, window["positive_id"], int(lists.ids[i]), int(score))
                    for row in batch[asks].itertuples()
                    for window, hits in zip(row.windows, lists.best(row, k, same_label))
                    for i, score in hits
                ]
                yield pd.DataFrame(found, columns=["anchor_id", "positive_id", "vec_id", "score"]).astype(
                    {"positive_id": "Int64"}
                )

    best = dealt.select("vec_id", "label", "v", "windows").mapInPandas(search, _FOUND)
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _each(count: int):
    return F.explode(F.sequence(F.lit(0), F.lit(count - 1)).cast("array<long>"))


class SortedLists:
    """A block of rows with one sorted list per dimension."""

    def __init__(self, rows: pd.DataFrame):
        rows = rows.sort_values("vec_id")
        self.ids, self.labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
        self.table = np.stack(rows["v"].to_list())
        self.order = self.table.argsort(axis=0, kind="stable").astype(np.int32)

    def best(self, anchor, k: int, same_label: bool) -> list[list[tuple[int, int]]]:
        """For each window of the anchor, the places and scores of the ``k`` best rows, best first."""
        v, n = np.asarray(anchor.v), len(self.ids)
        rising, falling = np.flatnonzero(v < 0), np.flatnonzero(v > 0)
        fits = ((self.labels == anchor.label) == same_label) & (self.ids != anchor.vec_id)
        met, scores = np.zeros(n, bool), np.zeros(n, np.int64)
        reached, step = 0, FIRST_STEP
        while True:
            until = min(reached + step, n)
            fresh = np.zeros(n, bool)
            fresh[self.order[reached:until, rising]] = True
            fresh[self.order[n - until : n - reached, falling]] = True
            if until == n:  # an anchor of zeros reads no list
                fresh[:] = True
            fresh &= ~met
            scores[fresh] = self.table[fresh] @ v
            met |= fresh
            threshold = self._reached(v, rising, until - 1) + self._reached(v, falling, n - until)
            found = [self._top(np.flatnonzero(met & fits), scores, window, k) for window in anchor.windows]
            if met.all() or all(
                threshold < (hits[-1][1] if len(hits) == k else window["least"])
                for window, hits in zip(anchor.windows, found)
            ):
                return found
            reached, step = until, 3 * step

    def _reached(self, v: np.ndarray, dimensions: np.ndarray, place: int) -> int:
        """What the values at one place of these dimensions' lists add to a score."""
        return int(self.table[self.order[place, dimensions], dimensions] @ v[dimensions])

    @staticmethod
    def _top(rows: np.ndarray, scores: np.ndarray, window: dict, k: int) -> list[tuple[int, int]]:
        score = scores[rows]
        inside = (score >= window["least"]) & (score <= window["most"])
        rows, score = rows[inside], score[inside]
        if len(rows) > k:  # all that tie with the k-th stay, as rows stand in the order of their ids
            enough = score >= np.partition(score, len(score) - k)[len(score) - k]
            rows, score = rows[enough], score[enough]
        order = np.argsort(-score, kind="stable")[:k]
        return list(zip(rows[order].tolist(), score[order].tolist()))
