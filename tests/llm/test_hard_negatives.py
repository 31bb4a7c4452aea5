"""Mined negatives against a search through all pairs. All vectors are made up."""

from __future__ import annotations

import numpy as np
import pytest

from emporium.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<double>, label int, windows string"
UNUSABLE = [
    (900, None, 1, "x"),
    (910, [], 1, "x"),
    (920, [float("nan")] * 6, 1, "x"),
    (930, [None] * 6, 1, "x"),
    (940, [float("-inf")] * 6, 1, "x"),
    (950, [1.0] * 6, None, "x"),
    (None, [1.0] * 6, 1, "x"),
]


def plain(rows, positives=5, negatives=10):
    table = {i: (label, np.floor(256 * np.array(v)).astype(int)) for i, v, label, _ in rows}
    found = []
    for anchor, (label, v) in table.items():
        if anchor % 10 == 0:
            others = sorted((-int(w @ v), i, other) for i, (other, w) in table.items() if i != anchor)
            for best, positive, _ in [o for o in others if o[2] == label][:positives]:
                fits = [(s, i) for s, i, other in others if other != label and 30 * -best <= 100 * -s <= 90 * -best]
                found += [(anchor, positive, n, i, -best, -s) for n, (s, i) in enumerate(fits[:negatives], 1)]
    return sorted(found)


@pytest.mark.parametrize("block_values, block_anchors, first_step", [(4_000_000, 50_000, 16), (120, 7, 1)])
def test_negatives_match_brute_force(spark, monkeypatch, block_values, block_anchors, first_step):
    monkeypatch.setattr(hard_negatives, "BLOCK_VALUES", block_values)
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", block_anchors)
    monkeypatch.setattr(hard_negatives, "FIRST_STEP", first_step)
    draw = np.random.default_rng(3)
    centers = draw.normal(size=(4, 6))
    table = (centers[draw.integers(0, 4, 300)] + draw.normal(size=(300, 6)) * 0.5).round(3)
    table[100:140] = table[0]  # ties
    table[150] = 0
    rows = [(i, v.tolist(), int(draw.integers(0, 3)), "x") for i, v in enumerate(table)]
    data = spark.createDataFrame(rows + UNUSABLE + rows[:20], SCHEMA)
    found = hard_negatives.mine(data.where("vec_id % 10 = 0"), data)
    want = plain(rows)
    assert len(want) > 500 and sorted(map(tuple, found.collect())) == want


def test_nothing_to_find(spark):
    one = spark.createDataFrame([(0, [1.0, 2.0], 1, "x")], SCHEMA)
    assert hard_negatives.mine(one, one).count() == 0
    assert hard_negatives.mine(one.limit(0), one).count() == 0
    assert hard_negatives.mine(one, one.limit(0)).count() == 0


def test_search_stops_before_it_has_read_everything():
    # One long list of rows far below the anchor's matches.
    rows = [(i, 1, np.array([1000 - i, 1000 - i])) for i in range(1000)]
    lists = hard_negatives.SortedLists(hard_negatives.pd.DataFrame(rows, columns=["vec_id", "label", "v"]))
    lists.table[200:] = 10**9  # would change the result if it were scored
    anchor = hard_negatives.pd.Series({"vec_id": -1, "label": 1, "v": [1, 1], "windows": [{"least": 0, "most": 10**6}]})
    assert lists.best(anchor, 3, same_label=True) == [[(0, 2000), (1, 1998), (2, 1996)]]
