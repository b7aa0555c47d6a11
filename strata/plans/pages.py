"""Report pages: every visual of a page computed together under one filter context.

A page reads the year-partitioned snapshot, so under a selected year each
visual scans only that year's partition (plus what the prior-year card
needs). The result has one row per visual row: the visual's name and the
row as JSON, which keeps visuals with different columns in one table.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.plans import reports
from strata.plans.context import ReportContext

Visual = Callable[[DataFrame, ReportContext], DataFrame]

EXECUTIVE_OVERVIEW: Mapping[str, Visual] = {
    "card_total_sales": reports.card_total_sales,
    "card_profit_margin": reports.card_profit_margin,
    "card_yoy_growth": reports.card_yoy_growth,
    "sales_by_province": reports.sales_by_province,
    "monthly_sales_and_margin": reports.monthly_sales_and_margin,
    "order_channel_breakdown": reports.order_channel_breakdown,
    "monthly_price_vs_customer_spend": reports.monthly_price_vs_customer_spend,
}

CUSTOMER_ANALYSIS: Mapping[str, Visual] = {
    "age_gender_matrix": reports.age_gender_matrix,
    "segment_sales_by_month": reports.segment_sales_by_month,
    "top_customers": reports.top_customers,
    "monthly_customer_value_vs_count": reports.monthly_customer_value_vs_count,
}

PRODUCT_ANALYSIS: Mapping[str, Visual] = {
    "product_performance_matrix": reports.product_performance_matrix,
    "product_catalogue": reports.product_catalogue,
    "orders_by_category": reports.orders_by_category,
    "price_tier_ribbon": reports.price_tier_ribbon,
}

ALL_VISUALS: Mapping[str, Visual] = {**EXECUTIVE_OVERVIEW, **CUSTOMER_ANALYSIS, **PRODUCT_ANALYSIS}


def as_rows(name: str, df: DataFrame) -> DataFrame:
    return df.select(F.lit(name).alias("visual"), F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias("row"))


def page(sales: DataFrame, ctx: ReportContext, visuals: Mapping[str, Visual]) -> DataFrame:
    """All visuals of a page as (visual, row) rows."""
    parts = [as_rows(name, fn(sales, ctx)) for name, fn in visuals.items()]
    return reduce(lambda a, b: a.unionByName(b), parts)


def slicer_lists(sales: DataFrame, calendar_years: DataFrame, ctx: ReportContext, columns=("province", "customer_segment", "price_tier")) -> DataFrame:
    """Values each slicer offers under the context; years come from the calendar."""
    f = sales.where(ctx.predicate())
    parts = [f.select(F.lit(c).alias("slicer"), F.col(c).cast("string").alias("value")).distinct() for c in columns]
    years = calendar_years.where(~F.col("year").isin(*ctx.excluded_years) if ctx.excluded_years else F.lit(True))
    parts.append(years.select(F.lit("year").alias("slicer"), F.col("year").cast("string").alias("value")))
    return reduce(lambda a, b: a.unionByName(b), parts)
