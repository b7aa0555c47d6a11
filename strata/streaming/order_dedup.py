"""A list of order lines without re-sent copies, kept up to date as raw lines stream in.

A line is a copy if an earlier one equals it in every column, where NULL equals NULL. Copies can
come any time later, so the stream's state remembers every distinct line, spread over the shuffle
partitions that the query first starts with. Keep large states on disk: set
`spark.sql.streaming.stateStore.providerClass` to Spark's RocksDB provider
(`strata.session.RECOMMENDED_CONF` does). The file sink's commit log makes each batch count once,
so a restart neither loses nor repeats lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from strata.sources.schemas import CRM_SALES_DETAILS
from strata.streaming.aggregates import order_lines_stream


def start_order_dedup(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str, files_per_batch: int = 32) -> StreamingQuery:
    """Append each line that is new to the list in `out_dir`.

    Every batch opens and commits all partitions of the state, however few lines it brings, so a
    backlog is taken in batches of many files, which are also read in parallel.
    """
    return (
        order_lines_stream(spark, source_dir, files_per_batch)
        .dropDuplicates()
        .writeStream.format("parquet")
        .option("path", out_dir)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .queryName("order_dedup")
        .start()
    )


def read_order_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    """The distinct lines so far: only files committed by the sink are read."""
    return spark.read.schema(CRM_SALES_DETAILS.schema).parquet(out_dir)
