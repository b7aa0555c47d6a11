"""Warehouse storage: namespaces, run folders and atomic publication.

Layout under a root folder (shared storage on a cluster):

    <root>/<ns>/_runs/<run_id>/<table>/     one folder per write of a published set
                                            (silver: dim_customer, dim_product, fact_orders;
                                            gold: sales_analytics, the year-partitioned snapshot)
    <root>/<ns>/_published/                 append-only log: (run_id, tables, published_at, replaces)
    <root>/bronze/<table>/load_id=<run_id>/ raw tables, quarantine and file outcomes, one folder per load
                                            (see `strata.sources.bronze_load`)
    <root>/ops/etl_run_log/                 append-only run log
    <root>/ops/dq_history/                  append-only data-quality history

A set of tables (the three Silver tables, or the snapshot) is written into a
fresh run folder and becomes visible only when one row naming that run is
appended to the namespace's publication log. Readers resolve the latest
published run, so they never see a mix of runs, and a failed or interrupted
run leaves the previous tables visible. A rerun writes a new folder and
publishes the same contents.

In the catalogue, the names of a set are views that all read one more view,
`<ns>._published_run`. It holds the id of the run to show, so replacing it
switches all names at once, and a query finds all of them in the same run.

The root is taken from the session: `strata.warehouse.dir` if set, else a
folder under `spark.checkpoint.dir`, which a cluster points at shared storage.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PUBLISH_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType(), False),
        T.StructField("tables", T.ArrayType(T.StringType()), False),
        T.StructField("published_at", T.TimestampNTZType(), False),
        T.StructField("replaces", T.BooleanType()),
    ]
)


def storage_root(spark: SparkSession) -> str:
    """Shared folder for written tables, read from the session configuration."""
    root = spark.conf.get("strata.warehouse.dir", None)
    if root:
        return root
    checkpoint = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not checkpoint:
        raise RuntimeError("set strata.warehouse.dir or spark.checkpoint.dir to a shared folder")
    return os.path.join(checkpoint, "strata-warehouse")


def warehouse_for(spark: SparkSession, source_dir: str) -> Warehouse:
    """The warehouse that holds what is built from one source folder."""
    tag = hashlib.sha1(os.path.abspath(source_dir).encode()).hexdigest()[:12]
    return Warehouse(os.path.join(storage_root(spark), tag))


def new_run_id() -> str:
    return str(uuid.uuid4())


def now() -> dt.datetime:
    return dt.datetime.now().replace(microsecond=0)


@dataclass(frozen=True)
class Warehouse:
    root: str

    def path(self, namespace: str, *parts: str) -> str:
        return os.path.join(self.root, namespace, *parts)

    def run_path(self, namespace: str, run_id: str, table: str) -> str:
        return self.path(namespace, "_runs", run_id, table)

    def ensure_namespaces(self, spark: SparkSession, namespaces=("bronze", "silver", "gold", "ops")) -> None:
        for ns in namespaces:
            spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {ns} LOCATION '{self.path(ns)}'")

    # Publication of a set of tables written under one run.
    def publish(self, spark: SparkSession, namespace: str, run_id: str, tables: list[str], replaces: bool = True) -> None:
        """Make a run's tables visible, in place of earlier ones or, unless it `replaces` them, beside them."""
        row = [(run_id, list(tables), dt.datetime.now(), replaces)]
        spark.createDataFrame(row, PUBLISH_SCHEMA).coalesce(1).write.mode("append").parquet(self.path(namespace, "_published"))

    def publications(self, spark: SparkSession, namespace: str) -> DataFrame | None:
        """The publication log of a namespace, or None before its first publication."""
        log_path = self.path(namespace, "_published")
        return spark.read.schema(PUBLISH_SCHEMA).parquet(log_path) if _exists(spark, log_path) else None

    def published_run(self, spark: SparkSession, namespace: str, table: str | None = None) -> str | None:
        """The latest run published in a namespace (with `table`, if given), or None."""
        log = self.publications(spark, namespace)
        if log is None:
            return None
        if table is not None:
            log = log.where(F.array_contains("tables", table))
        last = log.orderBy(F.col("published_at").desc(), F.col("run_id").desc()).limit(1).collect()
        return last[0]["run_id"] if last else None

    def read_published(self, spark: SparkSession, namespace: str, table: str) -> DataFrame:
        run_id = self.published_run(spark, namespace, table)
        if run_id is None:
            raise FileNotFoundError(f"{table} is not published in {namespace}")
        return spark.read.parquet(self.run_path(namespace, run_id, table))

    def show_run(self, spark: SparkSession, namespace: str, run_id: str, tables: Sequence[str]) -> None:
        """Let the catalogue names `<namespace>.<table>` show one run's tables, all from the same moment."""
        pointer = f"{namespace}._published_run"
        if not spark.catalog.tableExists(pointer):
            spark.sql(f"CREATE OR REPLACE VIEW {pointer} AS SELECT CAST(NULL AS STRING) AS run_id")
        for table in tables:
            name, runs, location = f"{namespace}.{table}", f"{namespace}._runs_of_{table}", self.run_path(namespace, run_id, table)
            if not spark.catalog.tableExists(runs):
                columns = spark.read.parquet(location).schema
                fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in columns)
                spark.sql(f"CREATE TABLE {runs} ({fields}, run_id STRING) USING parquet PARTITIONED BY (run_id) LOCATION '{self.path(namespace, '_names', table)}'")
            spark.sql(f"ALTER TABLE {runs} ADD IF NOT EXISTS PARTITION (run_id = '{run_id}') LOCATION '{location}'")
            fields = ", ".join(f"`{c}`" for c in spark.table(runs).columns if c != "run_id")
            spark.sql(f"CREATE VIEW IF NOT EXISTS {name} AS SELECT {fields} FROM {runs} WHERE run_id = (SELECT run_id FROM {pointer})")
        spark.sql(f"CREATE OR REPLACE VIEW {pointer} AS SELECT '{run_id}' AS run_id")

    def register(self, spark: SparkSession, namespace: str, table: str, location: str) -> None:
        """Point the catalog table `<namespace>.<table>` at a location (external table)."""
        spark.sql(f"DROP TABLE IF EXISTS {namespace}.{table}")
        spark.sql(f"CREATE TABLE {namespace}.{table} USING parquet LOCATION '{location}'")


def _exists(spark: SparkSession, path: str) -> bool:
    """Whether a Parquet folder can be read (it exists and holds files)."""
    try:
        spark.read.schema(PUBLISH_SCHEMA).parquet(path).limit(0).collect()
        return True
    except AnalysisException:
        return False
