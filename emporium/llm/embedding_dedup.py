"""Near-duplicate vectors by a forest of random-projection trees.

Each tree splits the space again and again at the median along a random
direction. Vectors close to a split go down both sides, so that neighbours
seldom part, and several trees make up for those that do. Only vectors that
share a leaf are compared, each such pair by its exact cosine.

Splits cut through any group of near copies that is larger than a leaf. Such
groups are therefore looked for in a sample first, and each has a leaf of its
own, with all vectors close to the group's centre.

Equal vectors are compared once, as a class with a count. A leaf reports how
many links each vector has and one link to its smallest neighbour's group, not
the pairs themselves; a pair that meets in several leaves counts in the first.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.llm.vectors import is_finite
from emporium.operators.components import connected_components
from emporium.session import stored

MIN_COSINE = 0.9
TREES = 8
#: Share of a node's vectors next to a split, on each side, that go down both sides.
SPILL = 0.08
#: Vectors that a leaf should hold.
LEAF_ROWS = 800
#: Numbers in the sample of vectors from which the trees take their medians.
SAMPLE_VALUES = 2_000_000
#: Rows that are compared in one piece; larger leaves are compared block by block.
BLOCK_ROWS = 2_000
#: Sampled vectors among which large groups are looked for.
GROUP_SAMPLE = 10_000
#: Fewest sampled vectors in a leaf.
_LEAST_SAMPLE = 12


class Forest:
    """Random directions with the borders of each split, in arrays indexed by node.

    The first nodes are the leaves of large groups, one for each row of ``centres``.
    """

    def __init__(self, sample: np.ndarray, rows: int, min_cosine: float, trees: int = TREES, seed: int = 7):
        self.min_cosine = min_cosine
        self.centres = large_groups(sample[:GROUP_SAMPLE], rows, min_cosine)
        self.draw = np.random.default_rng(seed)
        self.directions: list[np.ndarray] = list(self.centres)
        self.borders: list[tuple[float, float, float]] = [(0.0, 0.0, 0.0)] * len(self.centres)
        self.children: list[tuple[int, int]] = [(-1, -1)] * len(self.centres)
        self.roots = [self._grow(sample, rows) for _ in range(trees)]

    def _grow(self, sample: np.ndarray, rows: float) -> int:
        node = len(self.children)
        self.directions.append(self.draw.standard_normal(sample.shape[1]))
        self.borders.append((0.0, 0.0, 0.0))
        self.children.append((-1, -1))
        if rows > LEAF_ROWS and len(sample) >= 2 * _LEAST_SAMPLE:
            along = sample @ self.directions[node]
            low, middle, high = np.quantile(along, [0.5 - SPILL, 0.5, 0.5 + SPILL])
            self.borders[node] = (low, middle, high)
            share = 0.5 + SPILL
            self.children[node] = (
                self._grow(sample[along <= high], rows * share),
                self._grow(sample[along >= low], rows * share),
            )
        return node

    def leaves(self, vectors: np.ndarray) -> list[list[int]]:
        """The leaves, rising, that each vector falls into."""
        found = [np.flatnonzero(near).tolist() for near in vectors @ self.centres.T >= self.min_cosine]
        todo = [(root, np.arange(len(vectors))) for root in self.roots]
        while todo:
            node, rows = todo.pop()
            left, right = self.children[node]
            if left < 0:
                for row in rows:
                    found[row].append(node)
            elif len(rows):
                along = vectors[rows] @ self.directions[node]
                low, _, high = self.borders[node]
                todo += [(left, rows[along <= high]), (right, rows[along >= low])]
        return [sorted(leaves) for leaves in found]


def large_groups(sample: np.ndarray, rows: int, min_cosine: float) -> np.ndarray:
    """Centres of the groups of near copies that hold more of all ``rows`` than a leaf should.

    Two vectors of a group have a cosine of ``min_cosine`` or more, and so has
    each with the mean of all.
    """
    least = max(_LEAST_SAMPLE, LEAF_ROWS * len(sample) / rows)
    near = np.concatenate([(part @ sample.T >= min_cosine).sum(axis=1) for part in np.array_split(sample, 20)])
    open_, centres = np.ones(len(sample), bool), []
    for seed in np.argsort(-near, kind="stable")[: (near >= least).sum()]:
        if open_[seed]:
            group = open_ & (sample @ sample[seed] >= min_cosine)
            open_[seed] = False
            if group.sum() >= least:
                centre = sample[group].mean(axis=0)
                centres.append(centre / np.linalg.norm(centre))
                open_ &= sample @ centres[-1] < min_cosine
    return np.array(centres).reshape(-1, sample.shape[1])


def near_duplicates(
    vectors: DataFrame, min_cosine: float = MIN_COSINE, id_column: str = "vec_id", vector_column: str = "embedding"
) -> DataFrame:
    """``vec_id, n_links, component_id, kept``, one row per row of ``vectors``.

    ``n_links`` counts the other rows found with a cosine of ``min_cosine`` or
    more, ``component_id`` is the smallest id reachable over links, and
    ``kept`` marks the row with that id. Vectors that are null, empty, zero or
    hold null or non-finite numbers link with nothing, and so do rows without
    an id. Repeated rows count as vectors of their own. All vectors have one
    length; other columns are ignored.
    """
    rows = vectors.select(F.col(id_column).alias("vec_id"), F.col(vector_column).cast("array<double>").alias("vector"))
    usable = F.col("vec_id").isNotNull() & is_finite("vector") & F.exists("vector", lambda x: x != 0)
    classes = rows.where(usable).groupBy("vector").agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
    classes = stored(classes.withColumn("key", F.monotonically_increasing_id()))
    found = stored(_compare(classes, min_cosine))
    links = found.groupBy("key").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select("key", "neighbour")).withColumnRenamed("node", "key")
    labelled = classes.join(groups, "key", "left").withColumn("component", F.coalesce("component", "key"))
    smallest = labelled.groupBy("component").agg(F.min("first_id").alias("component_id"))
    labelled = labelled.join(smallest, "component").join(links, "key", "left")
    known = labelled.select(
        "vector", "component_id", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")
    )
    linked = rows.where(usable).join(known, "vector").select("vec_id", "n_links", "component_id")
    alone = rows.where(~usable).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.union(alone).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))


def _compare(classes: DataFrame, min_cosine: float) -> DataFrame:
    """``key, links, neighbour`` from each leaf, for the vectors that have links in it."""
    size, length = classes.agg(F.count("*"), F.max(F.size("vector"))).first()
    if not size:
        return classes.select("key", F.lit(0).cast("long").alias("links"), F.col("key").alias("neighbour")).limit(0)
    sample = classes.orderBy(F.xxhash64("key")).limit(max(1000, SAMPLE_VALUES // length)).select("vector").toPandas()
    forest = Forest(_unit(sample["vector"]), size, min_cosine)

    def descend(batches):
        for batch in batches:
            unit = _unit(batch["vector"])
            yield pd.DataFrame(
                {"key": batch["key"], "copies": batch["copies"], "unit": list(unit), "leaves": forest.leaves(unit)}
            )

    placed = stored(
        classes.select("key", "copies", "vector").mapInPandas(
            descend, "key long, copies long, unit array<double>, leaves array<int>"
        )
    )
    # The forest has a bounded number of leaves; large ones are compared block by block.
    counts = placed.select(F.explode("leaves").alias("leaf")).groupBy("leaf").count().where(F.col("count") > BLOCK_ROWS)
    blocks = {r["leaf"]: -(-r["count"] // BLOCK_ROWS) for r in counts.collect()}
    blocks_of = F.create_map(*[F.lit(x) for pair in blocks.items() for x in pair]) if blocks else None
    in_leaf = placed.withColumn("leaf", F.explode("leaves")).withColumn(
        "blocks", F.coalesce(F.try_element_at(blocks_of, "leaf"), F.lit(1)) if blocks else F.lit(1)
    )
    own = F.pmod(F.xxhash64("key"), "blocks").cast("int")
    met = in_leaf.withColumn("block", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    met = met.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")}).drop("other", "blocks")

    def compare(batch: pd.DataFrame) -> pd.DataFrame:
        return _links(batch, min_cosine)

    return met.groupBy("leaf", "low", "high").applyInPandas(compare, "key long, links long, neighbour long")


def _unit(vectors: pd.Series) -> np.ndarray:
    """Rows of length one; dividing by the largest component first keeps huge and tiny ones in range."""
    table = np.array(vectors.tolist(), float)
    table /= np.abs(table).max(axis=1, keepdims=True)
    return table / np.linalg.norm(table, axis=1, keepdims=True)


def _links(batch: pd.DataFrame, min_cosine: float) -> pd.DataFrame:
    """Links between the two blocks of a leaf (or inside one) that no earlier leaf holds."""
    leaf, low, high = (int(batch[c].iloc[0]) for c in ("leaf", "low", "high"))
    sides = [batch[batch["block"] == block] for block in (low, high)]
    if not all(map(len, sides)):
        return pd.DataFrame({"key": [], "links": [], "neighbour": []}, dtype=np.int64)
    unit = [np.array(side["unit"].tolist()) for side in sides]
    close = unit[0] @ unit[1].T >= min_cosine
    if low == high:
        close = np.triu(close, 1)
    _drop_met(close, *[[[x for x in leaves if x < leaf] for leaves in side["leaves"]] for side in sides])
    if low == high:
        close |= close.T
    linked = [close.any(axis=1), close.any(axis=0)]
    close = close[linked[0]][:, linked[1]]
    key, copies = ([side[c].to_numpy()[rows] for side, rows in zip(sides, linked)] for c in ("key", "copies"))
    links = [close @ copies[1], copies[0] @ close]
    smallest = list(key)
    while close.size:
        before = smallest
        first = np.minimum(before[0], _smallest(close, before[1]))
        smallest = [first, np.minimum(before[1], _smallest(close.T, first))]
        if all(map(np.array_equal, before, smallest)):
            break
    found = [pd.DataFrame({"key": k, "links": n, "neighbour": s}) for k, n, s in zip(key, links, smallest)]
    return found[0] if low == high else pd.concat(found)


def _smallest(close: np.ndarray, label: np.ndarray) -> np.ndarray:
    """For each row of ``close``, the smallest label among its links."""
    order = np.argsort(label, kind="stable")
    return label[order][close[:, order].argmax(axis=1)]


def _drop_met(close: np.ndarray, first_leaves: list[list[int]], second_leaves: list[list[int]]) -> None:
    """Clear the pairs of ``close`` whose vectors share one of the given leaves."""
    width = max(map(len, first_leaves)), max(map(len, second_leaves))
    ours, theirs = (
        np.array([[*x, *[none] * (n - len(x))] for x in leaves], np.int64).reshape(len(leaves), n)
        for leaves, n, none in zip((first_leaves, second_leaves), width, (-1, -2))
    )
    # Leaves of large groups come first and settle most pairs of a crowded leaf.
    first, second = np.nonzero(close)
    for column in range(width[0]):
        for other in range(width[1]) if len(first) else ():
            met = ours[first, column] == theirs[second, other]
            if met.any():
                close[first[met], second[met]] = False
                first, second = first[~met], second[~met]
