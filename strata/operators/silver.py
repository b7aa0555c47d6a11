"""Silver layer: the conformed customer and product dimensions and the sales fact.

Customers and products keep their latest CRM version per business key.
Customers are enriched with the ERP birthdate and address. The fact keeps
every raw order line, resolves the customer through the CRM id and takes the
current product cost.

ERP tables are reduced to one row per key (with a match count) before they
are joined, so the join never multiplies dimension rows silently: a key with
two ERP matches is reported by `customer_key_violations` and blocks the build.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions import rules
from strata.operators.dedup import latest_per_key
from strata.sources.raw import RawTables

DIM_CUSTOMER_COLUMNS = (
    "cust_key",
    "customer_id",
    "first_name",
    "last_name",
    "email",
    "phone",
    "gender",
    "birthdate",
    "province",
    "country",
    "created_date",
)
DIM_PRODUCT_COLUMNS = (
    "prd_key",
    "product_id",
    "product_name",
    "category",
    "cost",
    "list_price",
    "launch_date",
    "discontinued_date",
    "is_active",
)
FACT_COLUMNS = (
    "order_id",
    "order_number",
    "cust_key",
    "prd_key",
    "qty",
    "unit_price",
    "cost",
    "order_date",
    "order_channel",
)


class BuildFailed(RuntimeError):
    """A dimension failed its key check and must not be published."""


def latest_customers(crm_cust_info: DataFrame) -> DataFrame:
    """Latest CRM row per customer key (newest create date, then highest id)."""
    return latest_per_key(
        crm_cust_info,
        rules.match_key("cust_key"),
        order_by=("cust_create_date", "cust_id"),
    )


def latest_products(crm_prd_info: DataFrame) -> DataFrame:
    """Latest CRM row per product key (newest launch date, then highest id)."""
    return latest_per_key(
        crm_prd_info,
        rules.match_key("prd_key"),
        order_by=("prd_launch_date", "prd_id"),
    )


def birthdate_matches(erp_cust_info: DataFrame) -> DataFrame:
    """ERP birthdates reduced to one row per matching key, with the number of rows behind it."""
    return erp_cust_info.groupBy(rules.match_key("cust_key").alias("_key")).agg(
        F.count(F.lit(1)).alias("_birth_rows"),
        F.max("birthdate").alias("birthdate"),
    )


def location_matches(erp_locations: DataFrame) -> DataFrame:
    """ERP addresses reduced to one row per matching key, with the number of rows behind it."""
    return erp_locations.groupBy(rules.match_key("cust_key").alias("_key")).agg(
        F.count(F.lit(1)).alias("_loc_rows"),
        F.max(F.struct("province", "country")).alias("_loc"),
    )


def _enriched_customers(raw: RawTables) -> DataFrame:
    latest = latest_customers(raw.crm_cust_info)
    return (
        latest.join(birthdate_matches(raw.erp_cust_info), "_key", "left")
        .join(location_matches(raw.erp_locations), "_key", "left")
    )


def silver_dim_customer(raw: RawTables, loaded_at: dt.datetime | None = None, enriched: DataFrame | None = None) -> DataFrame:
    """The customer dimension, one row per key, without the key check.

    Use `customer_key_violations` (or `build_dim_customer`) to refuse a build
    whose keys are NULL or matched by several ERP rows. `enriched` lets the
    dimension and its key check share one plan.
    """
    c = _enriched_customers(raw) if enriched is None else enriched
    out = c.select(
        F.col("cust_key"),
        F.col("cust_id").alias("customer_id"),
        rules.trim_spaces("cust_firstname").alias("first_name"),
        rules.trim_spaces("cust_lastname").alias("last_name"),
        F.col("cust_email").alias("email"),
        F.col("cust_phone").alias("phone"),
        rules.standardize_gender("cust_gender").alias("gender"),
        F.col("birthdate"),
        F.col("_loc.province").alias("province"),
        F.col("_loc.country").alias("country"),
        F.col("cust_create_date").alias("created_date"),
    )
    return _stamp(out, loaded_at)


def silver_dim_product(raw: RawTables, loaded_at: dt.datetime | None = None) -> DataFrame:
    """The product dimension, one row per key; inactive products stay."""
    p = latest_products(raw.crm_prd_info)
    out = p.select(
        F.col("prd_key"),
        F.col("prd_id").alias("product_id"),
        F.col("prd_name").alias("product_name"),
        F.col("prd_category").alias("category"),
        F.col("prd_cost").alias("cost"),
        F.col("prd_list_price").alias("list_price"),
        F.col("prd_launch_date").alias("launch_date"),
        F.col("prd_discontinued_date").alias("discontinued_date"),
        rules.is_active("prd_discontinued_date").alias("is_active"),
    )
    return _stamp(out, loaded_at)


def silver_fact_orders(
    crm_sales_details: DataFrame,
    dim_customer: DataFrame,
    dim_product: DataFrame,
    loaded_at: dt.datetime | None = None,
) -> DataFrame:
    """Every raw order line with its customer key and current product cost.

    The customer resolves through the CRM id, so a superseded or unknown id
    leaves the key NULL, and an id shared by two customers repeats the line.
    """
    customers = dim_customer.select(F.col("customer_id").alias("_cid"), F.col("cust_key"))
    products = dim_product.select(rules.match_key("prd_key").alias("_pk"), F.col("cost"))
    s = crm_sales_details
    out = (
        s.join(customers, s["cust_id"] == customers["_cid"], "left")
        .join(products, rules.match_key(s["prd_key"]) == products["_pk"], "left")
        .select(
            s["ord_id"].alias("order_id"),
            s["ord_number"].alias("order_number"),
            F.col("cust_key"),
            s["prd_key"],
            s["qty"],
            s["unit_price"],
            F.col("cost"),
            s["order_date"],
            s["channel"].alias("order_channel"),
        )
    )
    return _stamp(out, loaded_at)


def customer_key_violations(raw: RawTables, enriched: DataFrame | None = None) -> DataFrame:
    """Keys of the would-be customer dimension that are NULL or would repeat.

    A kept row repeats once per ERP match (no match counts as one), so a key
    with two birthdates or two addresses would occur twice. The NULL key
    reports the raw rows that carry it.
    """
    c = _enriched_customers(raw) if enriched is None else enriched
    null_rows = raw.crm_cust_info.where(F.col("cust_key").isNull()).agg(F.count(F.lit(1)).alias("n"))
    repeated = c.where(F.col("_key").isNotNull()).select(
        F.lit("dim_customer").alias("table_name"),
        F.col("cust_key").alias("key_value"),
        (F.coalesce(F.col("_birth_rows"), F.lit(1)) * F.coalesce(F.col("_loc_rows"), F.lit(1))).cast("bigint").alias("occurrences"),
    ).where(F.col("occurrences") > 1)
    nulls = null_rows.where(F.col("n") > 0).select(
        F.lit("dim_customer").alias("table_name"),
        F.lit(None).cast("string").alias("key_value"),
        F.col("n").cast("bigint").alias("occurrences"),
    )
    return repeated.unionByName(nulls)


def product_key_violations(raw: RawTables) -> DataFrame:
    """Keys of the would-be product dimension that are NULL (dedup leaves no repeats)."""
    null_rows = raw.crm_prd_info.where(F.col("prd_key").isNull()).agg(F.count(F.lit(1)).alias("n"))
    return null_rows.where(F.col("n") > 0).select(
        F.lit("dim_product").alias("table_name"),
        F.lit(None).cast("string").alias("key_value"),
        F.col("n").cast("bigint").alias("occurrences"),
    )


def primary_key_check(raw: RawTables) -> DataFrame:
    """All key violations of both would-be dimensions; empty means publication may go ahead."""
    return customer_key_violations(raw).unionByName(product_key_violations(raw))


def has_rows(df: DataFrame) -> bool:
    """Whether a frame has at least one row, reading no more than one."""
    return len(df.limit(1).collect()) > 0


def build_dim_customer(raw: RawTables, loaded_at: dt.datetime | None = None) -> DataFrame:
    """The customer dimension, raising `BuildFailed` on a NULL or repeated key."""
    if has_rows(customer_key_violations(raw)):
        raise BuildFailed("dim_customer: NULL or repeated cust_key")
    return silver_dim_customer(raw, loaded_at)


def build_dim_product(raw: RawTables, loaded_at: dt.datetime | None = None) -> DataFrame:
    """The product dimension, raising `BuildFailed` on a NULL key."""
    if has_rows(product_key_violations(raw)):
        raise BuildFailed("dim_product: NULL prd_key")
    return silver_dim_product(raw, loaded_at)


def or_empty(build, raw: RawTables, *args) -> DataFrame:
    """A checked build that yields no rows (same columns) when its key check fails.

    The check is a lazy NOT EXISTS subquery over the violations, so it runs
    inside the query that reads the dimension instead of as a separate job.
    The customer dimension and its check are built from one enriched plan.
    """
    if build is build_dim_customer:
        enriched = _enriched_customers(raw)
        dim = silver_dim_customer(raw, *args, enriched=enriched)
        return dim.where(~customer_key_violations(raw, enriched).exists())
    if build is build_dim_product:
        return silver_dim_product(raw, *args).where(~product_key_violations(raw).exists())
    raise ValueError(f"not a checked build: {build!r}")


def _stamp(df: DataFrame, loaded_at: dt.datetime | None) -> DataFrame:
    if loaded_at is None:
        return df
    return df.withColumn("dwh_loaded_date", F.lit(loaded_at.isoformat(sep=" ")).cast("timestamp_ntz"))
