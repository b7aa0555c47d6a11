"""Readers for the raw (Bronze) tables stored as Parquet."""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from strata.sources.schemas import RAW_LAYOUTS


@dataclass(frozen=True)
class RawTables:
    """The five raw tables of one load."""

    crm_cust_info: DataFrame
    crm_prd_info: DataFrame
    crm_sales_details: DataFrame
    erp_cust_info: DataFrame
    erp_locations: DataFrame

    def items(self) -> list[tuple[str, DataFrame]]:
        return [(name, getattr(self, name)) for name in RAW_LAYOUTS]


def read_raw_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table `<data_dir>/<name>.parquet` under its declared layout.

    The declared schema is given to the reader, so no file footers are read
    to infer it and only the declared columns can be requested.
    """
    path = os.path.join(data_dir, f"{name}.parquet")
    layout = RAW_LAYOUTS[name]
    return spark.read.schema(layout.schema).parquet(path)


def read_raw_tables(spark: SparkSession, data_dir: str) -> RawTables:
    """Read all five raw tables from a folder of `<name>.parquet` files."""
    return RawTables(**{name: read_raw_table(spark, data_dir, name) for name in RAW_LAYOUTS})
