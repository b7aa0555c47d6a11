"""What the columns of raw tables hold: a profile of every column, and one spelling for every label."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.sources.raw import RawTables
from strata.sources.schemas import DATETIME, RAW_LAYOUTS, Column

#: Columns whose values are labels that reports group by.
LABELS = {
    "crm_sales_details": ("channel", "status"),
    "crm_prd_info": ("prd_category", "prd_subcategory"),
    "erp_locations": ("city", "province", "country"),
}


def _values(df: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """One row (column_name, value) for each of a row's columns."""
    named = F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns))
    return df.select(F.inline(named))


def label_conformance(raw: RawTables) -> DataFrame:
    """Every spelling of a label in the raw tables, with the standard spelling that reports should show.

    Values that differ only in case and outer spaces are one label. Its standard is the trimmed
    spelling with the most rows, so a standard value stands for itself.
    """
    values = reduce(DataFrame.union, (_values(getattr(raw, table), columns) for table, columns in LABELS.items()))
    written = values.where("value IS NOT NULL").groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("row_count"))
    trimmed = written.withColumn("spelling", F.trim("value"))
    spellings = trimmed.groupBy("column_name", "spelling").agg(F.sum("row_count").alias("n"))
    label = F.lower("spelling").alias("label")
    standard = spellings.groupBy("column_name", label).agg(F.min(F.struct(-F.col("n"), "spelling")).getField("spelling").alias("standard_value"))
    found = trimmed.withColumn("label", F.lower("spelling")).join(standard, ["column_name", "label"])
    return found.select("column_name", "value", "row_count", "standard_value", (F.col("value") == F.col("standard_value")).alias("is_standard"))


def raw_column_profile(raw: RawTables) -> DataFrame:
    """Rows, gaps, distinct values, the most frequent value's rows and the range of every raw column.

    Each column is read by itself and its values are counted in their own type. So a task holds the
    counts of one column's values at a time, not those of all columns as text.
    """
    return reduce(DataFrame.union, (_column_profile(name, df, column) for name, df in raw.items() for column in RAW_LAYOUTS[name].columns))


def _column_profile(table: str, df: DataFrame, column: Column) -> DataFrame:
    counts = df.groupBy(F.col(column.name).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    filled = F.col("value").isNotNull()
    zero = lambda c: F.coalesce(c, F.lit(0))
    # Fractions of a second are cut off.
    text = lambda c: F.left(c.cast("string"), F.lit(19)) if column.kind == DATETIME else c.cast("string")
    return counts.agg(
        zero(F.sum("n")).alias("row_count"), zero(F.sum(F.when(~filled, F.col("n")))).alias("null_count"), F.count("value").alias("distinct_count"),
        zero(F.max(F.when(filled, F.col("n")))).alias("top_count"), text(F.min("value")).alias("min_value"), text(F.max("value")).alias("max_value"),
    ).select(F.lit(table).alias("table_name"), F.lit(column.name).alias("column_name"), "*")
