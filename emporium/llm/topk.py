"""Exact top-k search by inner product, as a join over Voronoi cells.

Data vectors belong to the cell of their nearest pivot, and each cell is summed
up by its size, its radius and its nearest distances. Queries are grouped
around pivots of their own. From the summaries alone follows a score that the
k-th best hit of every query in a group must reach, and, from a vector's
distance to its pivot, the best score it could reach with any query of the
group. Only vectors whose bound suffices are sent to the group, where the exact
scores are computed.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from emporium.llm.vectors import is_finite
from emporium.session import stored

K = 10
#: Vectors become whole numbers: floor(SCALE * x).
SCALE = 1024
#: Cells of the data, and queries per group.
PIVOTS, GROUP_QUERIES = 128, 256
#: Numbers in the block of data that a task holds at once.
BLOCK_VALUES = 2_000_000
#: Rounding errors of the bounds stay below this share of their terms.
_SLACK = 1e-9


def top_k(queries: DataFrame, data: DataFrame, k: int = K) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` best rows of ``data`` for each query.

    Both inputs have ``vec_id`` and ``embedding``. The score is the inner
    product of the whole-number vectors; ties go to the smaller ``vec_id``. A
    query never finds rows with its own id. Vectors that are null, empty or
    hold null or non-finite numbers, and rows without an id, take no part.
    Repeated rows count once. All vectors have one length.
    """
    queries, data = stored(_whole(queries)), stored(_whole(data))
    n_queries = queries.count()
    length = data.agg(F.max(F.size("v"))).first()[0]
    if not n_queries or not length:
        return data.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    pivots = _pivots(data, PIVOTS)
    centers = _pivots(queries, max(1, n_queries // GROUP_QUERIES))
    asked = stored(_nearest(queries, centers))
    groups = asked.groupBy("cell").agg(F.max("distance").alias("radius"), F.max("norm").alias("norm")).toPandas()
    placed = stored(_nearest(data, pivots))
    needed = _least_scores(_summaries(placed, k + 1), groups, pivots, centers)
    blocks = max(1, data.count() * length // BLOCK_VALUES)

    def send(batches):
        norms = np.linalg.norm(pivots, axis=1)
        center = centers[groups["cell"]]
        radius, longest = groups["radius"].to_numpy(), groups["norm"].to_numpy()
        for batch in batches:
            cell, distance = batch["cell"].to_numpy(), batch["distance"].to_numpy()[:, None]
            spread = norms[cell][:, None] * radius + distance * longest
            reach = pivots[cell] @ center.T + spread
            rows, to = np.nonzero(reach + _SLACK * (np.abs(reach) + spread) >= needed)
            yield batch[["vec_id", "v"]].iloc[rows].assign(cell=groups["cell"].to_numpy()[to])

    sent = placed.mapInPandas(send, "vec_id long, v array<long>, cell int")
    sent = sent.withColumn("block", F.pmod(F.xxhash64("vec_id", "v"), F.lit(blocks)).cast("int"))
    asking = asked.select("vec_id", "v", "cell", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))

    def solve(ours: pd.DataFrame, theirs: pd.DataFrame) -> pd.DataFrame:
        return _best(ours, theirs, k)

    best = asking.groupBy("cell", "block").cogroup(sent.groupBy("cell", "block"))
    best = best.applyInPandas(solve, "query_id long, vec_id long, score long").distinct()
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def _whole(vectors: DataFrame) -> DataFrame:
    known = vectors.where(F.col("vec_id").isNotNull() & is_finite("embedding"))
    whole = F.transform("embedding", lambda x: F.floor(SCALE * x.cast("double")).cast("long"))
    return known.select(F.col("vec_id").cast("long").alias("vec_id"), whole.alias("v")).distinct()


def _pivots(vectors: DataFrame, count: int) -> np.ndarray:
    """``count`` vectors chosen by a hash, as floating-point rows."""
    chosen = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(count).select("v").toPandas()
    return np.array(chosen["v"].tolist(), float)


def _nearest(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    """Each vector with its length, its nearest pivot and the distance to it."""
    squares = (pivots**2).sum(axis=1)

    def place(batches):
        for batch in batches:
            table = np.array(batch["v"].tolist(), float).reshape(len(batch), -1)
            cell = (squares - 2 * table @ pivots.T).argmin(axis=1) if len(batch) else np.zeros(0, int)
            distance = np.linalg.norm(table - pivots[cell], axis=1)
            yield batch.assign(cell=cell, distance=distance, norm=np.linalg.norm(table, axis=1))

    return vectors.mapInPandas(place, "vec_id long, v array<long>, cell int, distance double, norm double")


def _summaries(placed: DataFrame, k: int) -> pd.DataFrame:
    """The ``k``-th smallest distance of distinct ids in each cell that has so many.

    Each partition reports its ``k`` smallest only.
    """

    def smallest(batches):
        kept = pd.DataFrame({"cell": [], "distance": []})
        for batch in batches:
            both = pd.concat([kept, batch]).sort_values("distance")
            kept = both.groupby("cell").head(k)
        yield kept.astype({"cell": "int32", "distance": "float64"})

    once = placed.groupBy("cell", "vec_id").agg(F.max("distance").alias("distance")).select("cell", "distance")
    near = once.mapInPandas(smallest, "cell int, distance double")
    lists = near.groupBy("cell").agg(F.sort_array(F.collect_list("distance")).alias("near")).where(F.size("near") >= k)
    return lists.select("cell", F.col("near")[k - 1].alias("reach")).toPandas()


def _least_scores(cells: pd.DataFrame, groups: pd.DataFrame, pivots: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """For each query group, a score that the k-th best hit of all its queries reaches."""
    if cells.empty:
        return np.full(len(groups), -np.inf)
    pivot, center = pivots[cells["cell"]], centers[groups["cell"]]
    spread = np.linalg.norm(pivot, axis=1)[:, None] * groups["radius"].to_numpy()
    spread = spread + cells["reach"].to_numpy()[:, None] * groups["norm"].to_numpy()
    least = pivot @ center.T - spread
    return (least - _SLACK * (np.abs(least) + spread)).max(axis=0)


def _best(queries: pd.DataFrame, data: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` best rows of one block for each query of one group."""
    out = []
    if len(queries) and len(data):
        data = data.sort_values("vec_id", kind="stable")
        theirs, ids = np.array(data["v"].tolist()), data["vec_id"].to_numpy()
        ours, asking = np.array(queries["v"].tolist()), queries["vec_id"].to_numpy()
        largest = float(np.abs(theirs).max()) * float(np.abs(ours).max()) * theirs.shape[1]
        if largest < 2**53:  # floating-point products are exact
            theirs, ours = theirs.astype(float), ours.astype(float)
        for start in range(0, len(ours), 64):
            scores = (ours[start : start + 64] @ theirs.T).astype(np.int64)
            for query, row in zip(asking[start : start + 64], scores):
                others = np.flatnonzero(ids != query)
                row = row[others]
                if len(row) > 4 * k:
                    enough = np.partition(row, len(row) - 4 * k)[len(row) - 4 * k]
                    others, row = others[row >= enough], row[row >= enough]
                order = np.argsort(-row, kind="stable")
                found = pd.DataFrame({"query_id": query, "vec_id": ids[others[order]], "score": row[order]})
                out.append(found.drop_duplicates().head(k))
    return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
