"""Next-period demand per product from a linear trend over daily sales.

Daily units per product are summed by order creation date, from the shop's
first sale to the day before ``as_of``. A least-squares line y = a + b t is
fitted per product over all these days, days without sales counting as zero. The zero days need no rows: sums over t and t^2 are
closed forms, and only days with sales contribute to the sums of y and t*y,
so the fit is one map-side-combined aggregation per product. The forecast is
the line summed over the next ``horizon_days`` days, floored at zero.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.functions import calendar_days
from emporium.plans.marts import as_of_column


def daily_units(fct_orders: DataFrame, fct_order_items: DataFrame) -> DataFrame:
    """Units per (product, order creation date) for lines whose order exists."""
    per_order_product = (
        fct_order_items.where(F.col("order_id").isNotNull() & F.col("product_id").isNotNull())
        .groupBy("order_id", "product_id")
        .agg(F.sum("quantity").alias("units"))
    )
    dates = fct_orders.select("order_id", F.col("created_at").cast("date").alias("sale_date"))
    return (
        per_order_product.join(dates, "order_id")
        .groupBy("product_id", "sale_date")
        .agg(F.sum("units").cast("bigint").alias("units"))
    )


def product_demand_forecast(
    dim_products: DataFrame,
    fct_orders: DataFrame,
    fct_order_items: DataFrame,
    as_of: datetime | str | None = None,
    horizon_days: int = 30,
) -> DataFrame:
    """Per product: history totals, fitted daily level and trend, and forecast units for the horizon."""
    clock = as_of_column(as_of)
    first = fct_orders.agg(F.datediff(clock.cast("date"), F.min("created_at").cast("date"))).first()[0]
    history_days = max(2, first or 0)
    n = float(history_days)
    h = float(horizon_days)
    sum_t = n * (n - 1) / 2
    sum_tt = (n - 1) * n * (2 * n - 1) / 6
    # Day index t runs from 0 (oldest day of the window) to n - 1 (the day before as_of).
    sales = daily_units(fct_orders, fct_order_items).select(
        "product_id",
        "units",
        (F.lit(history_days) + calendar_days(clock, "sale_date")).alias("t"),
    ).where((F.col("t") >= 0) & (F.col("t") < history_days))
    fitted = sales.groupBy("product_id").agg(
        F.sum("units").cast("double").alias("sy"),
        F.sum(F.col("t") * F.col("units")).cast("double").alias("sty"),
        F.count(F.lit(1)).alias("sale_days"),
    )
    denominator = n * sum_tt - sum_t * sum_t
    b = (F.lit(n) * F.col("sty") - F.lit(sum_t) * F.col("sy")) / F.lit(denominator)
    a = (F.col("sy") - b * F.lit(sum_t)) / F.lit(n)
    future_t = h * n + h * (h - 1) / 2
    forecast = F.greatest(F.lit(0.0), F.lit(h) * a + b * F.lit(future_t))
    stats = fitted.select(
        "product_id",
        "sale_days",
        F.col("sy").alias("units_in_history"),
        (F.col("sy") / F.lit(n)).alias("mean_daily_units"),
        b.alias("trend_per_day"),
        forecast.alias("forecast_units"),
    )
    start = clock.cast("date")
    return dim_products.select("product_id").join(stats, "product_id", "left").select(
        "product_id",
        F.lit(history_days).alias("history_days"),
        F.coalesce(F.col("sale_days"), F.lit(0)).cast("bigint").alias("sale_days"),
        F.coalesce(F.col("units_in_history"), F.lit(0.0)).alias("units_in_history"),
        F.coalesce(F.col("mean_daily_units"), F.lit(0.0)).alias("mean_daily_units"),
        F.coalesce(F.col("trend_per_day"), F.lit(0.0)).alias("trend_per_day"),
        F.coalesce(F.col("forecast_units"), F.lit(0.0)).alias("forecast_units"),
        start.alias("forecast_start"),
        F.date_add(start, horizon_days - 1).alias("forecast_end"),
    )
