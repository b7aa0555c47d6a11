"""Loading CSV export files into the Bronze tables as they arrive, each file once.

The source is a landing folder of Parquet files holding export lines (file_name, line_no, line).
Every export file must arrive complete inside one landing file (a landing file may hold several
exports): an export split across landing files could be checked before all its lines are there.

Each micro-batch is an appending load of the Bronze store (`strata.sources.bronze_load`), which
remembers loaded files by name. So a batch that is replayed after a stop, a file that arrives
again and a stream that starts anew with an empty checkpoint folder all load each file once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from strata.plans.warehouse import Warehouse
from strata.sources.bronze_load import append_exports, file_outcomes

EXPORT_LINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), False),
        T.StructField("line_no", T.LongType(), False),
        T.StructField("line", T.StringType(), False),
    ]
)


def load_batch(spark: SparkSession, batch: DataFrame, warehouse: Warehouse) -> None:
    """Load one micro-batch of export lines; repeated copies of a line within it count once."""
    append_exports(spark, batch.dropDuplicates(["file_name", "line_no"]), warehouse)


def start_csv_ingest(
    spark: SparkSession,
    landing_dir: str,
    warehouse: Warehouse,
    checkpoint_dir: str,
    files_per_batch: int = 1,
) -> StreamingQuery:
    stream = spark.readStream.schema(EXPORT_LINE_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(landing_dir)
    return (
        stream.writeStream.foreachBatch(lambda df, _: load_batch(spark, df, warehouse))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .queryName("csv_ingest")
        .start()
    )


__all__ = ["file_outcomes", "load_batch", "start_csv_ingest"]
