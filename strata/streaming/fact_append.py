"""Appending newly arrived order lines to the sales fact.

Raw order lines stream in from a landing folder; each micro-batch is
resolved against the published customer and product dimensions (a
stream-static join, as in `strata.operators.silver.silver_fact_orders`) and
appended through Spark's file sink, whose commit log makes the append
exactly-once across stops and restarts. Repeated source lines are separate
arrivals and stay repeated; late lines are kept whatever their order date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from strata.operators import silver
from strata.streaming.aggregates import order_lines_stream


def start_fact_append(
    spark: SparkSession,
    source_dir: str,
    dim_customer: DataFrame,
    dim_product: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    files_per_batch: int = 1,
) -> StreamingQuery:
    lines = order_lines_stream(spark, source_dir, files_per_batch)
    resolved = silver.silver_fact_orders(lines, dim_customer, dim_product)
    return (
        resolved.writeStream.format("parquet")
        .option("path", out_dir)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .queryName("fact_append")
        .start()
    )


def read_fact(spark: SparkSession, out_dir: str) -> DataFrame:
    """The appended fact: only files committed by the sink are read."""
    return spark.read.parquet(out_dir)
