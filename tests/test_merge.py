"""Laws of the source-wins keyed merge (made-up rows)."""

from __future__ import annotations

from emporium.operators.merge import latest_versions, merge_outcome, merge_upsert
from tests.builders import d, orders, ts


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _base(spark):
    return orders(
        spark,
        [
            ("o1", "c1", "pending", d("10.00"), ts("2025-01-01 00:00"), ts("2025-01-02 00:00")),
            ("o2", "c2", "shipped", d("20.00"), ts("2025-01-01 00:00"), ts("2025-01-05 00:00")),
            ("o3", None, "pending", d("30.00"), ts("2025-01-01 00:00"), ts("2025-01-01 00:00")),
        ],
    )


def _batch(spark):
    return orders(
        spark,
        [
            # Two versions of o1: the later one wins.
            ("o1", "c1", "shipped", d("10.00"), ts("2025-01-01 00:00"), ts("2025-01-03 00:00")),
            ("o1", "c1", "delivered", d("10.00"), ts("2025-01-01 00:00"), ts("2025-01-04 00:00")),
            ("o1", "c1", "delivered", d("10.00"), ts("2025-01-01 00:00"), ts("2025-01-04 00:00")),
            # A stale re-delivery of o2 still replaces the base row.
            ("o2", "c2", "processing", d("20.00"), ts("2025-01-01 00:00"), ts("2025-01-02 00:00")),
            # A tie on updated_at: the status later in code-point order wins.
            ("o4", "c4", "cancelled", d("5.00"), ts("2025-01-06 00:00"), ts("2025-01-06 00:00")),
            ("o4", "c4", "delivered", d("5.00"), ts("2025-01-06 00:00"), ts("2025-01-06 00:00")),
        ],
    )


def test_merge_source_wins_and_keeps_target_only_rows(spark):
    merged = {r.id: r for r in merge_upsert(_base(spark), _batch(spark)).collect()}
    assert set(merged) == {"o1", "o2", "o3", "o4"}
    assert merged["o1"].status == "delivered"
    assert merged["o2"].status == "processing"
    assert merged["o3"].customer_id is None and merged["o3"].status == "pending"
    assert merged["o4"].status == "delivered"


def test_merge_is_idempotent(spark):
    once = merge_upsert(_base(spark), _batch(spark))
    twice = merge_upsert(once, _batch(spark))
    assert _rows(once) == _rows(twice)


def test_merge_with_empty_inputs(spark):
    empty = _base(spark).limit(0)
    assert _rows(merge_upsert(_base(spark), empty)) == _rows(_base(spark))
    assert _rows(merge_upsert(empty, _base(spark))) == _rows(_base(spark))


def test_nulls_rank_lowest_among_ties(spark):
    batch = orders(
        spark,
        [
            ("o1", None, "pending", d("1.00"), ts("2025-01-01 00:00"), ts("2025-01-02 00:00")),
            ("o1", "c1", "pending", d("1.00"), ts("2025-01-01 00:00"), ts("2025-01-02 00:00")),
        ],
    )
    assert latest_versions(batch).first().customer_id == "c1"


def test_versions_count_distinct_rows(spark):
    counted = {r.id: r.versions for r in latest_versions(_batch(spark), count_versions=True).collect()}
    assert counted == {"o1": 2, "o2": 1, "o4": 2}


def test_merge_outcome_laws(spark):
    row = merge_outcome(_base(spark), _batch(spark)).first()
    assert (row.batch_rows, row.batch_keys, row.inserted, row.replaced, row.kept, row.final_rows) == (6, 3, 1, 2, 1, 4)
    assert row.changed == 2
    assert row.batch_keys == row.inserted + row.replaced
    assert row.final_rows == row.inserted + row.replaced + row.kept
