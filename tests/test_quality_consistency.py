"""The violation listing and the quality report agree check by check."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from emporium.plans import quality
from emporium.plans.jobs import relations


@pytest.mark.parametrize("snapshot", ["sf0.01", "odd"])
def test_listed_rows_sum_to_reported_violations(spark, data_root, snapshot):
    r = relations(spark, f"{data_root}/{snapshot}")
    report = {(x.table_name, x.column_name, x.check_name): x.violations for x in quality.quality_report(r).collect()}
    listed = (
        quality.quality_violations(r)
        .groupBy("table_name", "column_name", "check_name")
        .agg(F.sum("offending_rows").alias("n"))
        .collect()
    )
    sums = {(x.table_name, x.column_name, x.check_name): x.n for x in listed}
    assert set(sums) == {k for k, v in report.items() if v > 0}
    for key, n in sums.items():
        if key[2] in ("unique", "unsold_products_have_no_sales"):
            assert n >= report[key]
        else:
            assert n == report[key], key
