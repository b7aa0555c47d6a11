"""Prior-year sales and year-over-year growth per calendar period.

For each period of the report calendar (a year, a year-month, or the whole
selection), the prior-year sales are the sales on the period's days each
moved back twelve months. Moving 29 February back lands on 28 February and
the set of moved days is de-duplicated; a period that holds 27 and 28
February of a year following a leap year also gets 29 February of that leap
year, which moving days alone never produces.

Only calendar predicates pick the days, so a year hidden from the report
still feeds the next year's comparison; fact predicates (slicers) apply to
the sales on both sides.

Plan: sales are pre-aggregated to (day, keys) first, so everything after the
first aggregate is small. Calendar days (tagged current) and moved-back days
(tagged prior) form one table, at most two rows per calendar day; a single
join with the daily totals and one aggregate then give both sums, with no
outer join between the two sides. The day table is not hinted for broadcast:
adaptive execution measures it once materialized and broadcasts it when it is
small (a bogus far-future order date cannot force a huge broadcast).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions import measures as M
from strata.operators.calendar import date_dimension

PeriodFn = Callable[[Column], Column]


def _is_leap(year: Column) -> Column:
    return ((year % 4 == 0) & (year % 100 != 0)) | (year % 400 == 0)


def prior_day_bridge(calendar: DataFrame) -> DataFrame:
    """(period, prior_date): the distinct moved-back days of each period, with the leap-day rule."""
    d = F.col("date")
    moved = calendar.select("period", F.add_months(d, -12).alias("prior_date"))
    feb_end = (
        calendar.where((F.month(d) == 2) & F.dayofmonth(d).isin(27, 28) & _is_leap(F.year(d) - 1))
        .groupBy("period", F.year(d).alias("y"))
        .agg(F.count_distinct(F.dayofmonth(d)).alias("n"))
        .where(F.col("n") == 2)
        .select("period", F.make_date(F.col("y") - 1, F.lit(2), F.lit(29)).alias("prior_date"))
    )
    return moved.unionByName(feb_end).distinct()


def daily_sales(sales: DataFrame, keys: Sequence[str], fact_predicate: Column) -> DataFrame:
    """Sales per (day, keys) over dated rows that pass the fact predicate."""
    return (
        sales.where(fact_predicate & F.col("order_date").isNotNull())
        .groupBy(F.col("order_date").alias("date"), *keys)
        .agg(F.sum(M.line_sales()).alias("sales"))
    )


def yoy_growth(total: Column, prior: Column) -> Column:
    """(total - prior) / prior with a NULL total taken as 0; 0 when prior is NULL or 0."""
    t = F.coalesce(total.cast("double"), F.lit(0.0))
    p = prior.cast("double")
    return F.when(p.isNull() | (p == 0), F.lit(0.0)).otherwise((t - p) / p)


def prior_year_comparison(
    sales: DataFrame,
    period: PeriodFn,
    keys: Sequence[str],
    calendar_predicate: Column,
    fact_predicate: Column,
    period_name: str = "period",
    calendar_dates: DataFrame | None = None,
) -> DataFrame:
    """Current and prior-year sales and growth per (period, keys).

    `period` maps a date column to its period label; `calendar_predicate`
    selects calendar days (on column `order_date`), `fact_predicate` selects
    sales rows. Rows where both sales figures are NULL are dropped.

    `calendar_dates` (a frame with a date column `order_date`) sets the
    calendar's first and last day; by default it is `sales` itself. The raw
    order lines give the same days as the wide table built from them, and
    reading one column of them is much cheaper than building the joins.
    """
    cal = date_dimension(sales if calendar_dates is None else calendar_dates).withColumnRenamed("date", "order_date").where(calendar_predicate)
    cal = cal.select(F.col("order_date").alias("date"), period(F.col("order_date")).alias("period"))
    bridge = prior_day_bridge(cal)
    # One day can be a current day of one period and a prior day of another,
    # so each (period, day) pair is tagged with the side it feeds.
    days = cal.select("period", "date", F.lit(True).alias("is_current")).unionByName(
        bridge.select("period", F.col("prior_date").alias("date"), F.lit(False).alias("is_current"))
    )
    daily = daily_sales(sales, keys, fact_predicate)
    out = (
        daily.join(days, "date")
        .groupBy("period", *keys)
        .agg(
            F.sum(F.when(F.col("is_current"), F.col("sales"))).cast(M.MONEY_SUM).alias("total_sales"),
            F.sum(F.when(~F.col("is_current"), F.col("sales"))).cast(M.MONEY_SUM).alias("prior_year_sales"),
        )
    )
    return out.where(F.col("total_sales").isNotNull() | F.col("prior_year_sales").isNotNull()).select(
        F.col("period").alias(period_name),
        *keys,
        "total_sales",
        "prior_year_sales",
        yoy_growth(F.col("total_sales"), F.col("prior_year_sales")).alias("yoy_growth"),
    )
