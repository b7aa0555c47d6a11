"""Running aggregates over order lines arriving as a stream.

The source is a folder of Parquet files of raw order lines (the
`crm_sales_details` layout) that grows as lines arrive. Aggregates are kept in
Structured Streaming state with no watermark: the groups are bounded by the
calendar (days or months times channels), and a late line, whatever its
delay, updates its own group.

Sink: each micro-batch writes the groups it changed (update mode) into its
own folder `batch=<id>`. A batch replayed after a failure overwrites that
folder, so nothing is lost or counted twice; readers take, per group, the
value from the latest batch that changed it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from strata.functions import measures as M
from strata.sources.schemas import CRM_SALES_DETAILS


def _batch_writer(out_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(out_dir, f"batch={batch_id}"))

    return write


def order_lines_stream(spark: SparkSession, source_dir: str, files_per_batch: int = 1) -> DataFrame:
    return (
        spark.readStream.schema(CRM_SALES_DETAILS.schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source_dir)
    )


def _start(agg: DataFrame, out_dir: str, checkpoint_dir: str, name: str) -> StreamingQuery:
    return (
        agg.writeStream.outputMode("update")
        .foreachBatch(_batch_writer(out_dir))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .queryName(name)
        .start()
    )


def daily_sales_by_channel(lines: DataFrame) -> DataFrame:
    """Lines and sales per (order day, channel); NULL day and channel are groups."""
    return lines.groupBy(F.to_date("order_date").alias("order_day"), F.col("channel")).agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.sum(M.line_sales()).alias("sales"),
    )


def quality_by_month(lines: DataFrame) -> DataFrame:
    """Invalid-line counts per order month ('YYYY-MM', NULL for undated lines)."""
    return lines.groupBy(F.date_format("order_date", "yyyy-MM").alias("order_month")).agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.count_if(F.col("qty").isNull() | (F.col("qty") <= 0)).cast("bigint").alias("bad_qty"),
        F.count_if(F.col("unit_price").isNull() | (F.col("unit_price") < 0)).cast("bigint").alias("bad_price"),
        F.count_if(F.col("ship_date") < F.col("order_date")).cast("bigint").alias("ship_before_order"),
    )


def start_daily_sales(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str, files_per_batch: int = 1) -> StreamingQuery:
    agg = daily_sales_by_channel(order_lines_stream(spark, source_dir, files_per_batch))
    return _start(agg, out_dir, checkpoint_dir, "daily_sales_by_channel")


def start_quality_monitor(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str, files_per_batch: int = 1) -> StreamingQuery:
    agg = quality_by_month(order_lines_stream(spark, source_dir, files_per_batch))
    return _start(agg, out_dir, checkpoint_dir, "quality_by_month")


def latest_values(spark: SparkSession, out_dir: str, keys: list[str], values: list[str]) -> DataFrame:
    """Current value of every group: the one written by the latest batch that changed it."""
    updates = spark.read.parquet(out_dir)
    latest = updates.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch")).alias("v"))
    return latest.select(*keys, *[F.col(f"v.{v}").alias(v) for v in values])


def read_daily_sales(spark: SparkSession, out_dir: str) -> DataFrame:
    out = latest_values(spark, out_dir, ["order_day", "channel"], ["lines", "sales"])
    return out.select("order_day", "channel", "lines", F.col("sales").cast(M.MONEY_SUM).alias("sales"))


def read_quality_by_month(spark: SparkSession, out_dir: str) -> DataFrame:
    return latest_values(spark, out_dir, ["order_month"], ["lines", "bad_qty", "bad_price", "ship_before_order"])


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query to process everything, re-raising its failure."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise err


def batch_aggregate(df: DataFrame, kind: str) -> DataFrame:
    """The same aggregate over a static table, for comparison with the stream's result."""
    if kind == "daily":
        a = daily_sales_by_channel(df)
        return a.select("order_day", "channel", "lines", F.col("sales").cast(M.MONEY_SUM).alias("sales"))
    return quality_by_month(df)


__all__ = [
    "batch_aggregate",
    "read_daily_sales",
    "read_quality_by_month",
    "run_to_end",
    "start_daily_sales",
    "start_quality_monitor",
]
