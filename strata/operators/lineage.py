"""Where reported sales come from: the export-file lines behind each row of the reporting table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions import rules
from strata.operators import silver
from strata.sources.raw import RawTables
from strata.sources.schemas import RAW_LAYOUTS


def _first_line() -> Column:
    """The first line of a group, by file name, then by number."""
    return F.min(F.struct("file_name", "line_no")).alias("source")


def _versions(table: DataFrame, layout: str) -> DataFrame:
    """Each distinct row with the first line that holds it. `source` comes last, so it never decides which version is newest."""
    return table.groupBy(*RAW_LAYOUTS[layout].names).agg(_first_line())


def sales_lineage(bronze: RawTables) -> DataFrame:
    """Per row of the reporting table: the lines of its order, customer, product, birthdate and address.

    The tables of `bronze` also carry `file_name` and `line_no`. The joins are those of the Silver
    fact, on the same keys, so rows repeat as they do there. There are no rows if a key check
    fails, as nothing is published then.
    """
    customers = silver.latest_customers(_versions(bronze.crm_cust_info, "crm_cust_info"))
    products = silver.latest_products(_versions(bronze.crm_prd_info, "crm_prd_info"))
    births, places = (t.groupBy(rules.match_key("cust_key").alias("_key")).agg(_first_line()) for t in (bronze.erp_cust_info, bronze.erp_locations))
    buyers = (
        customers.select("_key", "cust_key", F.col("cust_id").alias("_id"), F.col("source").alias("customer"))
        .join(births.withColumnRenamed("source", "birthdate"), "_key", "left")
        .join(places.withColumnRenamed("source", "location"), "_key", "left")
        .drop("_key")
    )
    goods = products.select(F.col("_key").alias("_product"), F.col("source").alias("product"))
    lines = bronze.crm_sales_details.select(F.col("ord_id").alias("order_id"), "cust_id", "prd_key", F.struct("file_name", "line_no").alias("sales"))
    traced = lines.join(buyers, F.col("cust_id") == F.col("_id"), "left").join(goods, rules.match_key("prd_key") == F.col("_product"), "left")
    sources = [
        F.col(f"{part}.{field}").alias(f"{part}_{name}")
        for part in ("sales", "customer", "product", "birthdate", "location")
        for field, name in (("file_name", "file"), ("line_no", "line"))
    ]
    return traced.where(~silver.primary_key_check(bronze).exists()).select("order_id", "cust_key", "prd_key", *sources)
