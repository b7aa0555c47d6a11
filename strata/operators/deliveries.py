"""How reported figures changed as export files arrived."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions import measures as M
from strata.functions import rules


def sales_restatements(order_lines: DataFrame, export_files: DataFrame) -> DataFrame:
    """Per order month and month of arrival: what arrived, and the order month's sales as reported from then on.

    `order_lines` carry the `file_name` they came with; lines of files without an arrival are left out.
    """
    arrival = export_files.select("file_name", rules.year_month("arrived_at").alias("arrival_month"))
    arrived = order_lines.join(arrival, "file_name").groupBy(rules.year_month("order_date").alias("order_month"), "arrival_month")
    added = arrived.agg(F.count(F.lit(1)).alias("added_lines"), F.sum(M.line_sales()).cast(M.MONEY_SUM).alias("added_sales"))
    so_far = Window.partitionBy("order_month").orderBy("arrival_month").rowsBetween(Window.unboundedPreceding, 0)
    return added.withColumn("reported_sales", F.sum("added_sales").over(so_far).cast(M.MONEY_SUM))
