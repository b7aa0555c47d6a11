"""Batch-by-batch upsert of CRM customer changes into the customer dimension.

The stored state is the winning CRM row per customer key. Merging a batch
unions it with the state and keeps, per key, the row that wins under the
dimension's ordering (newest create date, then highest id, then the other
columns; see `strata.operators.dedup`). That ordering is total, so a merge is
idempotent and commutative: applying a batch twice, or the batches in any
order, ends in the state a full rebuild from all rows would give. ERP
birthdates and addresses are attached to the final state exactly as in
`strata.operators.silver`.

Each merge writes a new state version into a folder of its own and then
appends the batch to the applied-batch log, which names the version and its
folder. A restart reads the log, skips applied batches and continues from the
last version; a merge interrupted before its log entry is simply redone into
a new folder, and nothing written earlier is overwritten.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, replace

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from strata.operators import silver
from strata.plans.warehouse import Warehouse
from strata.sources.raw import RawTables
from strata.sources.schemas import CRM_CUST_INFO

LOG_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.StringType(), False),
        T.StructField("version", T.LongType(), False),
        T.StructField("rows_in_batch", T.LongType(), False),
        T.StructField("keys_after", T.LongType(), False),
        T.StructField("state_path", T.StringType(), False),
    ]
)


@dataclass(frozen=True)
class CustomerMerge:
    warehouse: Warehouse
    name: str = "customer_merge"

    def _path(self, *parts: str) -> str:
        return self.warehouse.path("silver", "_incremental", self.name, *parts)

    def log(self, spark: SparkSession) -> DataFrame | None:
        try:
            df = spark.read.schema(LOG_SCHEMA).parquet(self._path("applied"))
            df.limit(0).collect()
            return df
        except AnalysisException:
            return None

    def _entries(self, spark: SparkSession) -> list:
        log = self.log(spark)
        return [] if log is None else log.collect()

    def applied(self, spark: SparkSession) -> dict[str, int]:
        """Applied batch ids and the state version each produced (bounded by the number of batches)."""
        return {r["batch_id"]: r["version"] for r in self._entries(spark)}

    def state(self, spark: SparkSession, entries: list | None = None) -> DataFrame:
        """The current winning CRM rows (empty before the first batch)."""
        entries = self._entries(spark) if entries is None else entries
        if not entries:
            return spark.createDataFrame([], CRM_CUST_INFO.schema)
        latest = max(entries, key=lambda r: r["version"])
        return spark.read.schema(CRM_CUST_INFO.schema).parquet(latest["state_path"])

    def apply(self, spark: SparkSession, batch_id: str, rows: DataFrame) -> bool:
        """Merge one batch; returns False when the batch was applied before."""
        entries = self._entries(spark)
        if any(r["batch_id"] == batch_id for r in entries):
            return False
        version = max((r["version"] for r in entries), default=0) + 1
        merged = silver.latest_customers(self.state(spark, entries).unionByName(rows.select(*CRM_CUST_INFO.names))).drop("_key")
        path = self._path("state", f"v={version}-{uuid.uuid4()}")
        merged.write.mode("errorifexists").parquet(path)
        written = spark.read.parquet(path)
        entry = [(batch_id, version, rows.count(), written.count(), path)]
        spark.createDataFrame(entry, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(self._path("applied"))
        return True

    def dimension(self, spark: SparkSession, raw: RawTables) -> DataFrame:
        """The customer dimension from the merged state and the ERP tables (no rows if keys fail)."""
        merged = replace(raw, crm_cust_info=self.state(spark))
        dim = silver.or_empty(silver.build_dim_customer, merged)
        return dim.select(*silver.DIM_CUSTOMER_COLUMNS)

