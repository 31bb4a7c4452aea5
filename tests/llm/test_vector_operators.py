"""Vector operators against brute force, with copies, ties and unusable rows. All vectors are made up."""

from __future__ import annotations

import numpy as np
import pytest

from emporium.llm import embedding_dedup, topk

UNUSABLE = [(900, None), (901, []), (902, [float("nan")] * 8), (903, [None] * 8), (904, [float("inf")] * 8)]


@pytest.fixture(scope="module")
def rows():
    draw = np.random.default_rng(6)
    centers = draw.normal(size=(300, 8))
    near = centers[:80].repeat(2, axis=0) + draw.normal(size=(160, 8)) * 0.05
    table = np.concatenate([centers, near, centers[:1].repeat(30, axis=0)]).round(4)
    return [(i, list(map(float, v))) for i, v in enumerate(table)]


def vectors(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>")


def test_links_are_found_by_the_forest(spark, rows, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "LEAF_ROWS", 60)
    monkeypatch.setattr(embedding_dedup, "BLOCK_ROWS", 25)
    everything = rows + UNUSABLE + [(905, [0.0] * 8)]
    found = {r["vec_id"]: r for r in embedding_dedup.near_duplicates(vectors(spark, everything)).collect()}
    table = np.array([v for _, v in rows])
    unit = table / np.linalg.norm(table, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.9).sum(axis=1) - 1
    got = np.array([found[i]["n_links"] for i, _ in rows])
    assert (got <= links).all() and got.sum() >= 0.95 * links.sum()
    assert all(found[i]["n_links"] == 0 and found[i]["kept"] for i in range(900, 906))
    assert len(found) == len(everything)
    assert all(r["kept"] == (r["vec_id"] == r["component_id"]) for r in found.values())
    assert embedding_dedup.near_duplicates(vectors(spark, [])).count() == 0


def test_a_large_group_of_near_copies_keeps_its_links(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "LEAF_ROWS", 40)
    monkeypatch.setattr(embedding_dedup, "BLOCK_ROWS", 300)
    draw = np.random.default_rng(8)
    group = draw.normal(size=16) + draw.normal(size=(1000, 16)) * 0.2
    table = np.concatenate([group, draw.normal(size=(2000, 16))])
    unit = table / np.linalg.norm(table, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.9).sum(axis=1) - 1
    found = embedding_dedup.near_duplicates(vectors(spark, [(i, v.tolist()) for i, v in enumerate(table)])).collect()
    got = np.array([r["n_links"] for r in sorted(found)])
    assert (got <= links).all() and got.sum() >= 0.98 * links.sum()


def test_top_k_is_exact(spark, rows, monkeypatch):
    monkeypatch.setattr(topk, "PIVOTS", 12)
    monkeypatch.setattr(topk, "GROUP_QUERIES", 5)
    monkeypatch.setattr(topk, "BLOCK_VALUES", 800)
    data = vectors(spark, rows + UNUSABLE + rows[:1])
    found = topk.top_k(data.where("vec_id % 20 = 0"), data)
    whole = np.floor(1024 * np.array([v for _, v in rows])).astype(int)
    want = []
    for q in range(0, len(rows), 20):
        best = sorted((-int(s), i) for i, s in enumerate(whole @ whole[q]) if i != q)[:10]
        want += [(q, rank + 1, i, -s) for rank, (s, i) in enumerate(best)]
    assert sorted(map(tuple, found.collect())) == want
    assert topk.top_k(data.limit(0), data).count() == 0
    assert topk.top_k(data.where("vec_id = 0"), data.where("vec_id < 3")).count() == 2
