"""Customer value segments from recency, frequency and monetary value (RFM).

Buyers are scored 1-5 on each dimension against quintile thresholds taken
from the whole buyer population with ``percentile_approx`` (one global,
map-side combined aggregation whose result is twelve numbers). Recency is
scored inversely: the most recent buyers score 5. Customers without orders
form their own segment.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporium.functions import calendar_days
from emporium.plans.marts import as_of_column

QUINTILES = [0.2, 0.4, 0.6, 0.8]

# Segment rules, checked in order; the first that holds names the segment.
SEGMENT_RULES = [
    ("champions", "r_score >= 4 AND f_score >= 4 AND m_score >= 4"),
    ("loyal", "r_score >= 3 AND f_score >= 4"),
    ("big_spenders", "m_score >= 5"),
    ("new", "r_score >= 4 AND f_score <= 1"),
    ("at_risk", "r_score <= 2 AND (f_score >= 3 OR m_score >= 3)"),
    ("hibernating", "r_score <= 2"),
    ("promising", "TRUE"),
]


def score(value: Column, thresholds: list[float], higher_is_better: bool = True) -> Column:
    """1 plus the number of thresholds below ``value`` (reversed when lower is better)."""
    above = sum((value > F.lit(t)).cast("int") for t in thresholds)
    s = F.lit(1) + above
    return s if higher_is_better else F.lit(len(thresholds) + 2) - s


def customer_value_segments(clv: DataFrame, as_of: datetime | str | None = None) -> DataFrame:
    """Per customer: recency in days, frequency, monetary value, the three scores and a segment."""
    base = clv.select(
        "customer_id",
        "country",
        calendar_days("last_order_date", as_of_column(as_of)).alias("recency_days"),
        F.col("order_count").alias("frequency"),
        F.col("total_lifetime_value").cast("double").alias("monetary"),
    )
    buyers = base.where(F.col("frequency") > 0)
    limits = buyers.agg(
        F.percentile_approx("recency_days", QUINTILES, 10000).alias("r"),
        F.percentile_approx("frequency", QUINTILES, 10000).alias("f"),
        F.percentile_approx("monetary", QUINTILES, 10000).alias("m"),
    ).first()
    r_t = [float(x) for x in (limits["r"] or [])]
    f_t = [float(x) for x in (limits["f"] or [])]
    m_t = [float(x) for x in (limits["m"] or [])]
    scored = base.select(
        "*",
        score(F.col("recency_days"), r_t, higher_is_better=False).alias("r_score"),
        score(F.col("frequency"), f_t).alias("f_score"),
        score(F.col("monetary"), m_t).alias("m_score"),
    )
    segment = F.when(F.col("frequency") == 0, F.lit("no_orders"))
    for name, rule in SEGMENT_RULES:
        segment = segment.when(F.expr(rule), F.lit(name))
    return scored.select(
        "customer_id",
        "country",
        "recency_days",
        "frequency",
        "monetary",
        F.when(F.col("frequency") > 0, F.col("r_score")).cast("int").alias("r_score"),
        F.when(F.col("frequency") > 0, F.col("f_score")).cast("int").alias("f_score"),
        F.when(F.col("frequency") > 0, F.col("m_score")).cast("int").alias("m_score"),
        segment.alias("segment"),
    )
