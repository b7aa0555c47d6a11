"""Approximate distinct counts for fast dashboards at scale.

`approx_count_distinct` keeps a HyperLogLog++ sketch per group: partial
sketches are built on each map task and merged after the shuffle, so the
shuffle carries one fixed-size sketch per group and task instead of every
distinct key. A relative standard deviation of 1% keeps estimates well within
5% of the exact count. The set of groups is exact; only counts are estimated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions import rules

DEFAULT_RSD = 0.01


def approx_orders_by_province(sales: DataFrame, rsd: float = DEFAULT_RSD) -> DataFrame:
    """Estimated distinct orders per (order year, province); NULL year and province are groups."""
    return sales.groupBy(F.year("order_date").cast("int").alias("order_year"), F.col("province")).agg(
        F.approx_count_distinct("order_id", rsd).cast("double").alias("approx_orders")
    )


def approx_unique_customers_by_month(sales: DataFrame, rsd: float = DEFAULT_RSD) -> DataFrame:
    """Estimated distinct known customers per year-month of dated lines (orphans not counted)."""
    return (
        sales.where(F.col("order_date").isNotNull())
        .groupBy(rules.year_month("order_date").alias("year_month"))
        .agg(F.approx_count_distinct("cust_key", rsd).cast("double").alias("approx_customers"))
    )
