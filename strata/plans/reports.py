"""The report's data visuals as DataFrame queries over the wide sales table.

Every function takes the wide table (`sales`, built lazily from the raw
tables or read from the stored snapshot) and a `ReportContext`, applies the
context's predicates once, and aggregates. Ratios divide group totals;
distinct counts are exact and count NULL as one value.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions import measures as M
from strata.functions import rules
from strata.operators.grouping import global_rank_desc, materialized, measures_by, rank_desc, share_of
from strata.operators.prior_year import prior_year_comparison, yoy_growth
from strata.plans.context import ReportContext


def _filtered(sales: DataFrame, ctx: ReportContext) -> DataFrame:
    if ctx.year is not None and "order_year" in sales.columns:
        # On the year-partitioned snapshot this prunes every other year's files.
        sales = sales.where(F.col("order_year") == ctx.year)
    return sales.where(ctx.predicate())


def _with_month(sales: DataFrame) -> DataFrame:
    return sales.withColumn("month_number", F.month("order_date")).withColumn("month", rules.month_short("order_date"))


def card_total_sales(sales: DataFrame, ctx: ReportContext) -> DataFrame:
    return _filtered(sales, ctx).agg(M.base_aggregate_columns(["total_sales"])[0])


def card_profit_margin(sales: DataFrame, ctx: ReportContext) -> DataFrame:
    return measures_by(_filtered(sales, ctx), [], ["profit_margin"], drop_all_null=False)


def card_yoy_growth(sales: DataFrame, ctx: ReportContext, calendar_dates: DataFrame | None = None) -> DataFrame:
    """Sales of the selection against the same days a year earlier; always one row.

    A selected year counts whole, wherever the sales begin and end. Without one,
    `calendar_dates` (or `sales`) sets the first and last day.
    """
    if ctx.year is not None:
        first, last = dt.date(ctx.year, 1, 1), dt.date(ctx.year, 12, 31)
        calendar_dates = sales.sparkSession.range(1).select(F.explode(F.array(F.lit(first), F.lit(last))).alias("order_date"))
        sales = sales.where(F.col("order_date").between(F.lit(dt.date(ctx.year - 1, 1, 1)), F.lit(last)))
        if "order_year" in sales.columns:
            sales = sales.where(F.col("order_year").isin(ctx.year - 1, ctx.year))
    cmp = prior_year_comparison(
        sales,
        period=lambda d: F.lit("selection"),
        keys=[],
        calendar_predicate=ctx.calendar_predicate(),
        fact_predicate=ctx.fact_predicate(),
        calendar_dates=calendar_dates,
    )
    # At most one row; a global aggregate turns "none" into one row of NULLs.
    one = cmp.agg(F.max("total_sales").alias("total_sales"), F.max("prior_year_sales").alias("prior_year_sales"))
    return one.select("total_sales", "prior_year_sales", yoy_growth(F.col("total_sales"), F.col("prior_year_sales")).alias("yoy_growth"))


def sales_by_province(sales: DataFrame, ctx: ReportContext) -> DataFrame:
    g = measures_by(_filtered(sales, ctx), ["province"], ["total_sales"])
    return g.withColumn("sales_rank", rank_desc("total_sales"))


def monthly_sales_and_margin(sales: DataFrame, ctx: ReportContext) -> DataFrame:
    return measures_by(_with_month(_filtered(sales, ctx)), ["month_number", "month"], ["total_sales", "profit_margin"], drop_all_null=False)


def order_channel_breakdown(sales: DataFrame, ctx: ReportContext) -> DataFrame:
    g = measures_by(
        _filtered(sales, ctx),
        ["order_channel"],
        ["total_orders", "avg_order_value"],
        drop_all_null=False,
        extra_bases=["category_count"],
    )
    return g.select(
        "order_channel",
        "total_orders",
        "avg_order_value",
        (F.col("total_orders") / F.sum("total_orders").over(_whole())).alias("order_share"),
        "category_count",
        rank_desc("total_orders").alias("orders_rank"),
    )


def monthly_price_vs_customer_spend(sales: DataFrame, ctx: ReportContext) -> DataFrame:
    return measures_by(_with_month(_filtered(sales, ctx)), ["month_number", "month"], ["sales_per_customer", "avg_selling_price"], drop_all_null=False)


def monthly_customer_value_vs_count(sales: DataFrame, ctx: ReportContext) -> DataFrame:
    return measures_by(_with_month(_filtered(sales, ctx)), ["month_number", "month"], ["profit_per_customer", "unique_customers"])


def age_gender_matrix(sales: DataFrame, ctx: ReportContext) -> DataFrame:
    """Sales per customer by (age group, gender), plus one total per age group."""
    f = _filtered(sales, ctx)
    g = f.groupingSets([["age_group", "gender"], ["age_group"]], "age_group", "gender").agg(
        *M.base_aggregate_columns(["total_sales", "unique_customers"]),
        (F.grouping_id() > 0).alias("is_total"),
    )
    return g.where(F.col("total_sales").isNotNull()).select(
        "age_group",
        "gender",
        "is_total",
        M.derived_column("sales_per_customer"),
    )


def segment_sales_by_month(sales: DataFrame, ctx: ReportContext) -> DataFrame:
    g = measures_by(_with_month(_filtered(sales, ctx)), ["month_number", "month", "customer_segment"], ["total_sales"], drop_all_null=False)
    return g.withColumn("month_share", share_of("total_sales", ["month_number"]))


def product_performance_matrix(sales: DataFrame, ctx: ReportContext) -> DataFrame:
    return measures_by(_filtered(sales, ctx), ["product_name", "price_tier"], ["avg_selling_price", "profit_margin", "total_sales"])


def product_catalogue(sales: DataFrame, ctx: ReportContext) -> DataFrame:
    """Sales and orders by (category, product name) with a recomputed total row."""
    g = measures_by(_filtered(sales, ctx), ["category", "product_name"], ["total_sales", "total_orders"], totals=True, drop_all_null=False)
    g = materialized(g)
    # One row per product, so the rank is spread over tasks like the catalogue itself.
    detail = global_rank_desc(g.where(~F.col("is_total")), "total_sales", "sales_rank")
    total = g.where(F.col("is_total")).withColumn("sales_rank", F.lit(None).cast("int"))
    return detail.unionByName(total)


def orders_by_category(sales: DataFrame, ctx: ReportContext) -> DataFrame:
    g = measures_by(_filtered(sales, ctx), ["category"], ["total_orders"], drop_all_null=False)
    return g.withColumn("order_share", F.col("total_orders") / F.sum("total_orders").over(_whole()))


def price_tier_ribbon(sales: DataFrame, ctx: ReportContext) -> DataFrame:
    g = measures_by(_with_month(_filtered(sales, ctx)), ["month_number", "month", "price_tier"], ["total_sales"])
    return g.withColumn("tier_rank", rank_desc("total_sales", ["month_number"]))


def top_customers(sales: DataFrame, ctx: ReportContext, n: int = 10) -> DataFrame:
    """Customer names whose gross-profit rank is at most `n` (ties at the cut kept), by sales.

    The cut is found without ranking every name in one task: a distributed
    top-n (each partition keeps its n best) gives the n-th largest profit,
    and the names at or above it are exactly those ranked at most n.
    """
    g = _filtered(sales, ctx).groupBy("customer_name").agg(*M.base_aggregate_columns(["total_sales", "gross_profit"]))
    g = materialized(g.where(F.col("gross_profit").isNotNull()))
    best = g.select("gross_profit").orderBy(F.col("gross_profit").desc()).limit(n).collect()
    if not best:
        return g.select("customer_name", "total_sales", "gross_profit", F.lit(None).cast("int").alias("sales_rank")).limit(0)
    cut = best[-1]["gross_profit"] if len(best) == n else None
    kept = g if cut is None else g.where(F.col("gross_profit") >= F.lit(cut))
    # Any number of names can tie at the cut, so the rank is spread over tasks.
    return global_rank_desc(kept.select("customer_name", "total_sales", "gross_profit"), "total_sales", "sales_rank")


def _whole():
    from pyspark.sql import Window

    return Window.partitionBy()
