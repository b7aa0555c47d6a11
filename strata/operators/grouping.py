"""Measures at any grouping, with totals recomputed from rows, and ranks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions import measures as M


def measures_by(
    sales: DataFrame,
    by: Sequence[str],
    measures: Sequence[str],
    totals: bool = False,
    drop_all_null: bool = True,
    extra_bases: Sequence[str] = (),
) -> DataFrame:
    """Evaluate `measures` per group of `by` in one aggregate.

    With `totals`, a grouping set adds one grand-total row (`is_total` true,
    grouping columns NULL) computed from the rows themselves, so distinct
    counts and ratios are exact there too; `grouping_id` tells it apart from a
    group whose key is NULL. The total row is there even without sales. Only the base aggregates the measures need are
    computed. Groups whose measures are all NULL are dropped.
    """
    bases = M.required_bases(list(measures) + list(extra_bases))
    agg_cols = M.base_aggregate_columns(bases)
    by = list(by)
    if totals:
        if by and {"total_orders", "unique_customers"} <= set(bases):
            sales, agg_cols = _lines_by_customer(sales, by, bases)
        grouped = sales.groupingSets([by, []], *by) if by else sales.groupBy()
        agg_cols = agg_cols + [(F.grouping_id() > 0).alias("is_total")] if by else agg_cols + [F.lit(True).alias("is_total")]
        out = grouped.agg(*agg_cols)
        if by:
            # Grouping sets over no rows give no rows, not even the total. A total of nothing is put
            # beside the groups; where there is a total, the two become one.
            nothing = sales.sparkSession.range(1).select(F.lit(True).alias("is_total"), *(F.lit(0).cast("bigint").alias(b) for b in bases if b in M.COUNTS))
            out = out.unionByName(nothing, allowMissingColumns=True).groupBy(*by, "is_total").agg(*(F.max(b).alias(b) for b in bases))
        keys = by + ["is_total"]
    else:
        out = sales.groupBy(*by).agg(*agg_cols)
        keys = by
    out = out.select(*keys, *[M.derived_column(m) for m in measures], *[F.col(b) for b in extra_bases if b not in measures])
    if drop_all_null and measures:
        out = out.where(F.greatest(*[F.col(m).isNotNull() for m in measures]) if len(measures) > 1 else F.col(measures[0]).isNotNull())
    return out


def _lines_by_customer(sales: DataFrame, by: list[str], bases: Sequence[str]) -> tuple[DataFrame, list[Column]]:
    """One row per group of `by` and customer, and the aggregates that give `bases` from such rows.

    Two distinct counts with a total would hold up to six entries per line in a task's memory, and
    a customer with many lines has them all in one task. So the lines are dealt out by order first:
    an order is then in one task, where its first line in each group and its first line of all are
    marked, and adding up the marks counts the orders exactly. The number of partitions is stated,
    as adaptive execution would merge them until each holds millions of lines. Lines without an
    order id count as one order; they are dealt out by their other values.
    """
    tasks = int(sales.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    no_order = F.col("order_id").isNull()
    sales = sales.withColumn("_spread", F.when(no_order, F.xxhash64("cust_key", "qty", "unit_price"))).repartition(tasks, "order_id", "_spread")
    order = Window.partitionBy("order_id", "_spread").orderBy(*by)
    # The rank is the row number of the group's first line in the order.
    sales = sales.withColumns({"_line": F.row_number().over(order), "_group_line": F.rank().over(order)})
    marks = {
        "_group_orders": F.count_if(~no_order & (F.col("_line") == F.col("_group_line"))),
        "_all_orders": F.count_if(~no_order & (F.col("_line") == 1)),
        "_no_order": F.max(no_order.cast("int")),
    }
    sums = [b for b in bases if b not in ("total_orders", "unique_customers")]
    rows = sales.groupBy(*dict.fromkeys([*by, "cust_key"])).agg(*M.base_aggregate_columns(sums), *(c.alias(name) for name, c in marks.items()))
    orders = F.when(F.grouping_id() > 0, F.sum("_all_orders")).otherwise(F.sum("_group_orders")) + F.max("_no_order")
    again = {b: F.sum(b).cast(M.MONEY_SUM if b in ("total_sales", "gross_profit") else "bigint") for b in sums}
    again |= {"total_orders": orders.cast("bigint"), "unique_customers": M.distinct_with_null(F.col("cust_key")).cast("bigint")}
    return rows, [again[b].alias(b) for b in bases]


def rank_desc(value: str, partition_by: Sequence[str] = ()) -> Column:
    """1 plus the number of rows in the partition with a strictly larger value; NULL ranks last."""
    w = Window.partitionBy(*partition_by).orderBy(F.col(value).desc_nulls_last())
    return F.rank().over(w).cast("int")


def share_of(value: str, partition_by: Sequence[str] = ()) -> Column:
    """The row's value over the sum of the partition's values, by the safe ratio."""
    w = Window.partitionBy(*partition_by)
    return M.divide(F.col(value), F.sum(F.col(value)).over(w))


def totals_above(df: DataFrame, value: str, totals: dict[str, Column], buckets: int = 64) -> DataFrame:
    """Per distinct `value`: each of `totals` over its own rows, and over all rows with a larger value (`<name>_above`).

    These are the figures of a window without partitions, but no task holds all rows: rows are
    first added up per distinct value (a partial aggregate, so a value shared by many rows
    collapses on the map side), distinct values are cut into buckets at approximate quantiles,
    added up inside their bucket, and raised by the totals of buckets with larger values. NULL
    comes after all values. Only the bucket bounds (at most `buckets` values) reach the driver.
    """
    v, names = F.col(value), list(totals)
    sums = df.groupBy(value).agg(*(total.alias(name) for name, total in totals.items()))
    probs = [i / buckets for i in range(1, buckets)]
    bounds = sorted(set(sums.where(v.isNotNull()).approxQuantile(value, probs, 0.001))) if buckets > 1 else []
    # A larger value never gets a smaller bucket number; NULL has a bucket of its own.
    larger = sum(((F.lit(b) <= v).cast("int") for b in bounds), F.lit(1))
    bucketed = sums.withColumn("_b", F.when(v.isNull(), F.lit(0)).otherwise(larger))
    before = Window.orderBy(F.col("_b").desc()).rowsBetween(Window.unboundedPreceding, -1)
    offsets = bucketed.groupBy("_b").agg(*(F.sum(n).alias(n) for n in names)).select("_b", *(F.coalesce(F.sum(n).over(before), F.lit(0)).alias(f"_{n}_off") for n in names))
    within = Window.partitionBy("_b").orderBy(v.desc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    inside = bucketed.select(value, "_b", *names, *(F.coalesce(F.sum(n).over(within), F.lit(0)).alias(f"_{n}_in") for n in names))
    return inside.join(F.broadcast(offsets), "_b").select(value, *names, *((F.col(f"_{n}_in") + F.col(f"_{n}_off")).alias(f"{n}_above") for n in names))


def global_rank_desc(df: DataFrame, value: str, out: str, buckets: int = 64) -> DataFrame:
    """Add `out` = 1 + the number of rows with a strictly larger `value` (NULL ranks last), distributed.

    Same result as `rank()` over a window without partitions (see `totals_above`).
    """
    ranks = totals_above(df, value, {"_rows": F.count(F.lit(1))}, buckets).select(F.col(value).alias("_v"), (F.col("_rows_above") + 1).cast("int").alias(out))
    return df.join(ranks, F.col(value).eqNullSafe(ranks["_v"]), "left").drop("_v")


def materialized(df: DataFrame) -> DataFrame:
    """Cut the lineage of `df` into the session's checkpoint folder, when one is set.

    Used for small intermediate results read more than once, so that reading
    them again does not recompute the plan that produced them.
    """
    if df.sparkSession.sparkContext.getCheckpointDir():
        return df.checkpoint(eager=True)
    return df


# Display order of calendar labels: each label sorts by its number column.
LABEL_SORT_KEYS = {"month": "month_number", "quarter": "quarter_no", "month_name": "month_no"}


def sort_by_column(df: DataFrame, label: str, key: str | None = None) -> DataFrame:
    """Order rows for display by a label's companion key (month names by month number, not alphabetically)."""
    key = key or LABEL_SORT_KEYS.get(label, label)
    return df.orderBy(F.col(key).asc_nulls_last(), F.col(label).asc_nulls_last())
