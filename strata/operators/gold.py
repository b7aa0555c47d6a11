"""Gold layer: the customer and product views and the wide reporting table.

`as_of` replaces the clock: ages, age groups, tenure and segments are
computed for that date, so a rerun with the same inputs gives the same rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions import rules
from strata.operators import silver
from strata.sources.raw import RawTables

SALES_COLUMNS = (
    "order_id",
    "cust_key",
    "prd_key",
    "customer_name",
    "gender",
    "birthdate",
    "customer_age",
    "age_group",
    "province",
    "customer_segment",
    "product_name",
    "category",
    "price_tier",
    "qty",
    "unit_price",
    "cost",
    "order_date",
    "order_channel",
)

CUSTOMER_ATTRIBUTES = ("gender", "birthdate", "customer_age", "age_group", "province", "customer_segment")
PRODUCT_ATTRIBUTES = ("product_name", "category", "price_tier")


def gold_dim_customer_info(dim_customer: DataFrame, as_of: dt.date) -> DataFrame:
    """Customers with display name, age, age group, tenure and tenure segment on `as_of`."""
    b = F.col("birthdate")
    created = F.col("created_date")
    return dim_customer.select(
        F.col("cust_key"),
        F.col("customer_id"),
        F.col("first_name"),
        F.col("last_name"),
        rules.display_name("first_name", "last_name").alias("customer_name"),
        F.col("gender"),
        b,
        rules.customer_age(b, as_of).alias("customer_age"),
        rules.age_group(b, as_of).alias("age_group"),
        F.col("province"),
        created,
        rules.tenure_days(created, as_of).alias("customer_tenure_days"),
        rules.tenure_years(created, as_of).alias("customer_tenure_years"),
        rules.customer_segment(created, as_of).alias("customer_segment"),
    )


def gold_dim_product_info(dim_product: DataFrame) -> DataFrame:
    """Products with their price tier; inactive products included."""
    return dim_product.select(
        "prd_key",
        "product_id",
        "product_name",
        "category",
        "cost",
        "list_price",
        rules.price_tier("list_price").alias("price_tier"),
    )


def gold_sales_analytics(fact: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Each fact line with customer and product attributes (NULL when unmatched)."""
    c = customers.select(
        rules.match_key("cust_key").alias("_ck"),
        F.col("first_name").alias("_first"),
        F.col("last_name").alias("_last"),
        *CUSTOMER_ATTRIBUTES,
    )
    p = products.select(rules.match_key("prd_key").alias("_pk"), *PRODUCT_ATTRIBUTES)
    joined = (
        fact.join(c, rules.match_key(fact["cust_key"]) == c["_ck"], "left")
        .join(p, rules.match_key(fact["prd_key"]) == p["_pk"], "left")
    )
    return _wide_columns(joined, fact["cust_key"], fact["prd_key"], fact["order_id"], fact["qty"], fact["unit_price"], fact["cost"], fact["order_date"], fact["order_channel"])


def sales_analytics(raw: RawTables, as_of: dt.date) -> DataFrame:
    """The wide reporting table built straight from the raw tables.

    Same rows as `gold_sales_analytics` over the Silver fact, with two joins
    instead of four: the customer view is matched by CRM id (which is how the
    fact finds its customer key) and the product view supplies both the cost
    and the product attributes. Key checks are not applied here; a failed
    dimension build yields no dimension rows, as in the layered build.
    """
    dim_customer = silver.or_empty(silver.build_dim_customer, raw)
    dim_product = silver.or_empty(silver.build_dim_product, raw)
    return sales_analytics_from_dims(raw.crm_sales_details, dim_customer, dim_product, as_of)


def sales_analytics_from_dims(sales: DataFrame, dim_customer: DataFrame, dim_product: DataFrame, as_of: dt.date) -> DataFrame:
    customers = gold_dim_customer_info(dim_customer, as_of).select(
        F.col("customer_id").alias("_cid"),
        F.col("cust_key"),
        F.col("first_name").alias("_first"),
        F.col("last_name").alias("_last"),
        *CUSTOMER_ATTRIBUTES,
    )
    products = gold_dim_product_info(dim_product).select(
        rules.match_key("prd_key").alias("_pk"), F.col("cost"), *PRODUCT_ATTRIBUTES
    )
    s = sales
    joined = s.join(customers, s["cust_id"] == customers["_cid"], "left").join(
        products, rules.match_key(s["prd_key"]) == products["_pk"], "left"
    )
    return _wide_columns(
        joined,
        F.col("cust_key"),
        s["prd_key"],
        s["ord_id"],
        s["qty"],
        s["unit_price"],
        F.col("cost"),
        s["order_date"],
        s["channel"],
    )


def _wide_columns(joined: DataFrame, cust_key, prd_key, order_id, qty, unit_price, cost, order_date, channel) -> DataFrame:
    return joined.select(
        order_id.alias("order_id"),
        cust_key.alias("cust_key"),
        prd_key.alias("prd_key"),
        rules.display_name("_first", "_last").alias("customer_name"),
        *CUSTOMER_ATTRIBUTES[:4],
        F.col("province"),
        F.col("customer_segment"),
        *PRODUCT_ATTRIBUTES,
        qty.alias("qty"),
        unit_price.alias("unit_price"),
        cost.alias("cost"),
        F.to_date(order_date).alias("order_date"),
        channel.alias("order_channel"),
    )
