"""Customers over time and by weight: versions, cohorts, concentration, chances of another order, and owners of orphan order lines."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions import measures as M
from strata.functions import rules
from strata.operators.grouping import totals_above
from strata.operators.silver import latest_customers

#: Columns that put a customer's versions in order: newest last, as the Silver dimension picks the newest.
VERSION_ORDER = ("cust_create_date", "cust_id", "cust_key", "cust_firstname", "cust_lastname", "cust_email", "cust_phone", "cust_gender")


def customer_history(crm_cust_info: DataFrame) -> DataFrame:
    """Every version of each CRM customer with the span of time it was valid.

    Spans of a key join without gaps: a version ends where the next one begins, and the newest,
    which is the one that the Silver dimension keeps, has no end. Exact repeats count once. A NULL
    is older than any value. Versions of one key are put in order by one task, which sorts them on
    disk if needed.
    """
    versions = crm_cust_info.where(F.col("cust_key").isNotNull()).dropDuplicates()
    in_order = Window.partitionBy(rules.match_key("cust_key")).orderBy(*(F.asc_nulls_first(c) for c in VERSION_ORDER))
    newest = F.lead(F.lit(True)).over(in_order).isNull()
    return versions.select(
        "cust_key",
        F.row_number().over(in_order).alias("version"),
        F.col("cust_id").alias("customer_id"),
        rules.trim_spaces("cust_firstname").alias("first_name"),
        rules.trim_spaces("cust_lastname").alias("last_name"),
        F.col("cust_email").alias("email"),
        F.col("cust_phone").alias("phone"),
        rules.standardize_gender("cust_gender").alias("gender"),
        F.col("cust_create_date").alias("valid_from"),
        F.lead("cust_create_date").over(in_order).alias("valid_to"),
        newest.alias("is_current"),
    )


def customer_concentration(sales: DataFrame) -> DataFrame:
    """Customers ranked by sales, with their share and that of all customers who sell as much or more.

    Ties share a rank and a cumulative figure. No task sees all customers: running figures are
    added up over ranges of sales (`totals_above`).
    """
    per_customer = sales.where(F.col("cust_key").isNotNull()).groupBy("cust_key").agg(F.sum(M.line_sales()).cast(M.MONEY_SUM).alias("total_sales"))
    per_customer = per_customer.where(F.col("total_sales").isNotNull())
    above = totals_above(per_customer, "total_sales", {"customers": F.count(F.lit(1)), "sales": F.sum("total_sales")})
    ranked = per_customer.join(above, "total_sales")
    cumulative = (F.col("sales_above") + F.col("sales")).cast(M.MONEY_SUM)
    everything = per_customer.agg(F.sum("total_sales").cast("double")).scalar()
    share = lambda part: F.when(everything != 0, part.cast("double") / everything)
    return ranked.select(
        "cust_key",
        "total_sales",
        (F.col("customers_above") + 1).cast("bigint").alias("sales_rank"),
        cumulative.alias("cumulative_sales"),
        share(F.col("total_sales")).alias("sales_share"),
        share(cumulative).alias("cumulative_share"),
    )


def cohort_retention(sales: DataFrame) -> DataFrame:
    """Per month of first order and months since: how many of the cohort's customers ordered, and their sales.

    Order lines are first added up by customer and month, so that a customer's months, not its
    lines, are searched for the first one.
    """
    dated = sales.where("order_date IS NOT NULL AND cust_key IS NOT NULL")
    month = F.trunc("order_date", "month").alias("month")
    monthly = dated.groupBy("cust_key", month).agg(F.sum(M.line_sales()).alias("sales"))
    first = F.min("month").over(Window.partitionBy("cust_key"))
    since = F.months_between("month", "first").cast("int")
    cohorts = monthly.withColumn("first", first).groupBy("first", since.alias("months_since")).agg(
        F.count(F.lit(1)).alias("active_customers"), F.sum("sales").cast(M.MONEY_SUM).alias("total_sales")
    )
    # All customers of a cohort are active in its first month.
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(Window.partitionBy("first"))
    return cohorts.withColumn("cohort_size", size).select(
        rules.year_month("first").alias("cohort_month"),
        "months_since",
        "cohort_size",
        "active_customers",
        (F.col("active_customers") / F.col("cohort_size")).alias("retention"),
        "total_sales",
    )


def orphan_sales_recovery(crm_cust_info: DataFrame, crm_sales_details: DataFrame) -> DataFrame:
    """The customer ids of order lines that find no current customer, and whose they were.

    An id that a single customer ever had, in any version, leads to that customer's current key.
    """
    known = crm_cust_info.where(F.col("cust_key").isNotNull())
    current = latest_customers(known).select("_key", "cust_key", F.col("cust_id").alias("current_id"))
    owners = known.where(F.col("cust_id").isNotNull()).groupBy(F.col("cust_id").alias("owned_id")).agg(
        F.count_distinct(rules.match_key("cust_key")).alias("candidates"), F.min(rules.match_key("cust_key")).alias("_key")
    )
    per_id = crm_sales_details.groupBy("cust_id").agg(F.count(F.lit(1)).alias("order_lines"), F.sum(M.line_sales()).cast(M.MONEY_SUM).alias("total_sales"))
    orphans = per_id.join(current.select("current_id").where("current_id IS NOT NULL").distinct(), F.col("cust_id") == F.col("current_id"), "left_anti")
    named = orphans.join(owners, F.col("cust_id") == F.col("owned_id"), "left").join(current.select("_key", "cust_key"), "_key", "left")
    return named.select("cust_id", "order_lines", "total_sales", F.coalesce("candidates", F.lit(0)).alias("candidates"), F.when(F.col("candidates") == 1, F.col("cust_key")).alias("cust_key"))


#: Days in which another order is looked for, days of orders that a score looks back on, and earlier years it learns from.
REORDER_DAYS, REORDER_HISTORY, REORDER_YEARS = 90, 730, 3
#: How many customers the share of all weighs as much as.
REORDER_PRIOR = 20


def reorder_scores(sales: DataFrame, tested_on: dt.date, predicted_on: dt.date) -> DataFrame:
    """How likely each customer is to order within 90 days of a date, for a past date (to test it) and a future one.

    A customer's chance is the share of customers with like habits who ordered in the same 90
    days of earlier years, so the season counts too. Habits are how many days of the last two years
    had orders, and how long ago the last order was, both in steps that widen. Shares of few
    customers are drawn towards the share of all. Only orders before the date count.

    Each customer is one row before anything is compared, and there are at most a few hundred habits.
    """
    days = sales.where("cust_key IS NOT NULL AND order_date IS NOT NULL").select("cust_key", "order_date").distinct()
    looks = [(cutoff, back, _years_before(cutoff, back)) for cutoff in (tested_on, predicted_on) for back in range(REORDER_YEARS + 1)]
    day = F.col("order_date")

    def look(cutoff: dt.date, back: int, start: dt.date) -> Column:
        recent = (day < F.lit(start)) & (day >= F.lit(start - dt.timedelta(REORDER_HISTORY)))
        return F.struct(
            F.lit(cutoff).alias("cutoff"),
            F.lit(back).alias("back"),
            F.count_if(recent).alias("order_days"),
            F.date_diff(F.lit(start), F.max(F.when(day < F.lit(start), day))).alias("days_since"),
            F.coalesce(F.bool_or((day >= F.lit(start)) & (day < F.lit(start + dt.timedelta(REORDER_DAYS)))), F.lit(False)).alias("ordered"),
        )

    seen = days.groupBy("cust_key").agg(F.array(*(look(*l) for l in looks)).alias("looks")).select("cust_key", F.inline("looks")).where("days_since IS NOT NULL")
    habits = {"often": F.round(4 * F.log2(F.col("order_days") + 1)).cast("int"), "lately": F.floor(F.log2(F.col("days_since") / REORDER_DAYS + 1)).cast("int")}
    seen = seen.withColumns(habits)
    counted = seen.where("back > 0").groupBy("cutoff", *habits).agg(F.count(F.lit(1)).alias("n"), F.count_if("ordered").alias("again"))
    # One customer of each kind is added, so that there is a share even without earlier years.
    overall = counted.groupBy("cutoff").agg(((F.sum("again") + 1) / (F.sum("n") + 2)).alias("overall"))
    scored = seen.where("back = 0").join(counted, ["cutoff", *habits], "left").join(overall, "cutoff", "left")
    share = (F.coalesce("again", F.lit(0)) + REORDER_PRIOR * F.coalesce("overall", F.lit(0.5))) / (F.coalesce("n", F.lit(0)) + REORDER_PRIOR)
    is_future = F.col("cutoff") == F.lit(predicted_on)
    return scored.select("cust_key", is_future.alias("is_future"), F.when(~is_future, F.col("ordered")).alias("ordered"), share.alias("reorder_probability"))


def _years_before(day: dt.date, years: int) -> dt.date:
    """The same weekday about `years` years earlier."""
    return day - dt.timedelta(364 * years)
