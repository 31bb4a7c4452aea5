"""Streamed and incremental maintenance reach the same state as one batch build,
however the changes arrive, and survive stops and restarts."""

from __future__ import annotations

import os
import shutil
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from emporium.operators.merge import merge_upsert
from emporium.plans import incremental, jobs, reports
from emporium.plans.warehouse import TableNames, stored_relations
from emporium.sources import catalog
from emporium.sources.tables import Sources, source_path
from emporium.streaming import changes

AS_OF = "2026-01-08 00:00:00"


def _rows(df, columns=None):
    rows = (df.select(*columns) if columns else df).collect()
    return sorted((tuple(r) for r in rows), key=lambda row: tuple((v is None, str(v)) for v in row))


def _folder_with_split_batch(sf_dir: str, parts: int) -> tuple[str, list[str]]:
    """A copy of the order extract, and files of consecutive change rows that can be moved into the batch folder."""
    folder = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    shutil.copy2(source_path(sf_dir, "customer_orders"), folder)
    os.makedirs(os.path.join(folder, "order_updates.parquet"))
    os.makedirs(os.path.join(folder, "later"))
    table = pq.read_table(source_path(sf_dir, "order_updates"))
    size = -(-table.num_rows // parts)
    files = [os.path.join(folder, "later", f"part-{i}.parquet") for i in range(parts)]
    for i, path in enumerate(files):
        pq.write_table(table.slice(i * size, size), path)
    return folder, files


def test_stream_resumes_over_a_batch_of_several_files(spark, sf001):
    folder, files = _folder_with_split_batch(sf001, 4)
    s = Sources(spark, sf001)
    expected = merge_upsert(s.orders, s.order_updates)

    def run():
        return changes.streamed(spark, folder, "customer_orders", "order_updates", max_files_per_trigger=1)

    for path in files[:2]:
        shutil.copy2(path, os.path.join(folder, "order_updates.parquet"))
    assert _rows(run()) != _rows(expected)
    for path in files[2:]:
        shutil.copy2(path, os.path.join(folder, "order_updates.parquet"))
    assert _rows(run()) == _rows(expected)
    log = changes.ChangeLog(
        spark, expected.schema, changes.state_dir(spark, folder, "customer_orders", "order_updates")
    )
    collected = log.changes().count()
    assert _rows(run()) == _rows(expected)
    assert log.changes().count() == collected == s.order_updates.count()


def test_a_replaced_batch_file_is_read_again(spark, sf001):
    folder = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    shutil.copy2(source_path(sf001, "customer_orders"), folder)
    batch = pq.read_table(source_path(sf001, "order_updates"))
    half = batch.num_rows // 2
    for part in (batch.slice(0, half), batch.slice(half)):
        pq.write_table(part, source_path(folder, "order_updates"))
        s = Sources(spark, folder)
        for _ in range(2):  # a restart over an unchanged file applies nothing twice
            found = changes.streamed(spark, folder, "customer_orders", "order_updates")
            assert _rows(found) == _rows(merge_upsert(s.orders, s.order_updates))


def test_a_late_file_with_an_old_time_is_read(spark):
    folder, state = (tempfile.mkdtemp(prefix="emporium-test-", dir="/tmp") for _ in range(2))
    log = changes.ChangeLog(spark, spark.range(1).schema, state)
    for part, age_days in enumerate((0, 400)):
        path = os.path.join(folder, f"{part}.parquet")
        pq.write_table(pa.table({"id": [part]}), path)
        written = os.stat(path).st_mtime - age_days * 86_400
        os.utime(path, (written, written))
        log.collect(folder)
    assert sorted(r["id"] for r in log.changes().collect()) == [0, 1]


def test_stream_jobs_equal_the_batch_jobs(spark, sf001):
    s = Sources(spark, sf001)
    orders = merge_upsert(s.orders, s.order_updates)
    assert _rows(jobs.stream_merge_order_updates(spark, sf001)) == _rows(orders)
    assert _rows(jobs.stream_merge_customer_updates(spark, sf001)) == _rows(jobs.merge_raw_customers(spark, sf001))
    assert _rows(jobs.stream_merge_product_updates(spark, sf001)) == _rows(jobs.merge_raw_products(spark, sf001))
    assert _rows(jobs.stream_daily_order_revenue(spark, sf001)) == _rows(reports.daily_order_revenue(orders))
    counts = reports.order_status_summary(orders.withColumnRenamed("id", "order_id"))
    assert _rows(jobs.stream_order_status_counts(spark, sf001)) == _rows(counts, ["status", "orders"])


def _everything(spark, names):
    stored = {name: _rows(df) for name, df in stored_relations(spark, names).items()}
    return stored | {"quality_report": _rows(spark.table(names.analytics("quality_report")))}


def _names(spark, prefix):
    names = TableNames(raw_db=f"{prefix}_raw", analytics_db=f"{prefix}_analytics", modeled_db=f"{prefix}_model")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {names.modeled_db}")
    return names


def test_incremental_refresh_equals_a_full_build_after_stops(spark, sf001, monkeypatch):
    full, steps = _names(spark, "full"), _names(spark, "steps")
    summary = _rows(jobs.refresh_warehouse(spark, sf001, full, AS_OF))
    batches = tempfile.mkdtemp(prefix="batches-", dir="/tmp")
    incremental.incremental_refresh(spark, sf001, steps, AS_OF, batch_dir=batches)
    for name in ("customer_updates", "product_updates", "order_updates"):
        shutil.copy2(source_path(sf001, name), batches)

    store = catalog.materialize_table
    for allowed in (1, 2):  # stop after one and after two more tables
        left = [allowed]

        def stopping(df, name, properties=None, left=left):
            if not left[0]:
                raise RuntimeError("stopped")
            left[0] -= 1
            return store(df, name, properties)

        monkeypatch.setattr(catalog, "materialize_table", stopping)
        with pytest.raises(RuntimeError, match="stopped"):
            incremental.incremental_refresh(spark, sf001, steps, AS_OF, batch_dir=batches)
        monkeypatch.setattr(catalog, "materialize_table", store)
    # Another job replaces a table meanwhile.
    catalog.materialize_table(spark.table(steps.raw("orders")).limit(5), steps.raw("orders"))
    assert _rows(incremental.incremental_refresh(spark, sf001, steps, AS_OF, batch_dir=batches)) == summary
    assert _everything(spark, steps) == _everything(spark, full)

    version = catalog.table_property(spark, steps.raw("orders"), incremental.INPUTS)
    monkeypatch.setattr(catalog, "materialize_table", None)  # a further run stores nothing
    assert _rows(incremental.incremental_refresh(spark, sf001, steps, AS_OF, batch_dir=batches)) == summary
    assert catalog.table_property(spark, steps.raw("orders"), incremental.INPUTS) == version


def test_a_table_replaces_files_the_catalog_does_not_know(spark):
    name = "publish_test.numbers"
    catalog.materialize_table(spark.range(3), name)
    spark.sql(f"DROP TABLE {name}")  # leaves the files, as another session would
    spark.range(4).write.parquet(f"{spark.conf.get('spark.sql.warehouse.dir')}/publish_test.db/numbers")
    assert catalog.materialize_table(spark.range(5), name).count() == 5
    assert catalog.materialize_table(spark.table(name).where("id > 1"), name).count() == 3
