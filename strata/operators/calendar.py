"""Calendars: the report calendar and whole-year date hierarchies.

Both are generated from two scalars (first and last date) with
`sequence` + `explode`, so their size is bounded by the date span, not by the
number of sales rows. That bound is what makes them safe to broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions import rules


def _days(bounds: DataFrame) -> DataFrame:
    return bounds.where(F.col("lo").isNotNull()).select(F.explode(F.sequence("lo", "hi")).alias("date"))


def date_dimension(sales: DataFrame, date_col: str = "order_date") -> DataFrame:
    """Every day from the first to the last date, with year, month, year-month and quarter labels."""
    bounds = sales.agg(F.min(date_col).alias("lo"), F.max(date_col).alias("hi"))
    d = F.col("date")
    return _days(bounds).select(
        d,
        F.year(d).alias("year"),
        F.month(d).alias("month_number"),
        rules.month_short(d).alias("month"),
        rules.year_month(d).alias("year_month"),
        rules.quarter_label(d).alias("quarter"),
    )


def date_hierarchy(df: DataFrame, date_col: str) -> DataFrame:
    """Calendar padded to whole years: year, quarter, month and day for each date."""
    bounds = df.agg(F.min(date_col).alias("lo"), F.max(date_col).alias("hi")).select(
        F.make_date(F.year("lo"), F.lit(1), F.lit(1)).alias("lo"),
        F.make_date(F.year("hi"), F.lit(12), F.lit(31)).alias("hi"),
    )
    d = F.col("date")
    return _days(bounds).select(
        d,
        F.year(d).alias("year"),
        F.month(d).alias("month_no"),
        rules.month_long(d).alias("month"),
        F.quarter(d).alias("quarter_no"),
        rules.quarter_long(d).alias("quarter"),
        F.dayofmonth(d).alias("day"),
    )
