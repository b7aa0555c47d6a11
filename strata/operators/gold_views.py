"""Spark SQL definitions of the three Gold views over the Silver catalog tables.

The views are evaluated when read, like the DataFrame builders in
`strata.operators.gold`, and use the same bands, tiers and labels (taken from
`strata.functions.rules`), so analysts get the same rows by name in SQL.
"""

from __future__ import annotations

import datetime as dt

from strata.functions import rules


def _when_chain(expr: str, bands, op: str, top: str) -> str:
    parts = [f"WHEN {expr} {op} {bound} THEN '{label}'" for bound, label in bands]
    return " ".join(parts) + f" ELSE '{top}'"


def _gender_case(col: str) -> str:
    code = f"upper(rtrim({col}))"
    whens = " ".join(
        f"WHEN {code} IN ({', '.join(repr(c) for c in codes)}) THEN '{label}'" for label, codes in rules.GENDER_CODES.items()
    )
    return f"CASE {whens} ELSE '{rules.GENDER_UNKNOWN}' END"


def customer_info_sql(source: str, as_of: dt.date) -> str:
    a = f"DATE'{as_of.isoformat()}'"
    y = f"(year({a}) - year(birthdate))"
    c = f"(year({a}) - year(created_date))"
    days = f"datediff({a}, to_date(created_date))"
    age_case = f"CASE WHEN birthdate IS NULL THEN '{rules.AGE_UNKNOWN}' " + _when_chain(y, rules.AGE_BANDS, "<", rules.AGE_TOP_LABEL) + " END"
    seg_case = "CASE " + _when_chain(c, rules.SEGMENT_BANDS, "<=", rules.SEGMENT_TOP_LABEL) + " END"
    return f"""
SELECT cust_key, customer_id, first_name, last_name,
       trim(concat(coalesce(first_name, ''), ' ', coalesce(last_name, ''))) AS customer_name,
       gender, birthdate,
       CAST({y} - CAST(add_months(birthdate, 12 * {y}) > {a} AS INT) AS INT) AS customer_age,
       {age_case} AS age_group,
       province, created_date,
       CAST({days} AS INT) AS customer_tenure_days,
       CAST(round(CAST({days} AS DECIMAL(10, 0)) / 365.25BD, 2) AS DECIMAL(10, 2)) AS customer_tenure_years,
       {seg_case} AS customer_segment
FROM {source}"""


def product_info_sql(source: str) -> str:
    tiers = " ".join(f"WHEN list_price > {bound} THEN '{label}'" for bound, label in rules.PRICE_TIERS)
    return f"""
SELECT prd_key, product_id, product_name, category, cost, list_price,
       CASE {tiers} ELSE '{rules.PRICE_TIER_FLOOR}' END AS price_tier
FROM {source}"""


def sales_analytics_sql(fact: str, customers: str, products: str) -> str:
    return f"""
SELECT f.order_id, f.cust_key, f.prd_key,
       trim(concat(coalesce(c.first_name, ''), ' ', coalesce(c.last_name, ''))) AS customer_name,
       c.gender, c.birthdate, c.customer_age, c.age_group, c.province, c.customer_segment,
       p.product_name, p.category, p.price_tier,
       f.qty, f.unit_price, f.cost, to_date(f.order_date) AS order_date, f.order_channel
FROM {fact} f
LEFT JOIN {customers} c ON upper(rtrim(f.cust_key)) = upper(rtrim(c.cust_key))
LEFT JOIN {products} p ON upper(rtrim(f.prd_key)) = upper(rtrim(p.prd_key))"""


GOLD_VIEWS = ("gold.dim_customer_info", "gold.dim_product_info", "gold.sales_analytics")


def create_gold_views(spark, as_of: dt.date, silver_ns: str = "silver", gold_ns: str = "gold") -> list[str]:
    """Create or replace the three Gold views; returns their names."""
    views = {
        f"{gold_ns}.dim_customer_info": customer_info_sql(f"{silver_ns}.dim_customer", as_of),
        f"{gold_ns}.dim_product_info": product_info_sql(f"{silver_ns}.dim_product"),
        f"{gold_ns}.sales_analytics": sales_analytics_sql(
            f"{silver_ns}.fact_orders", f"{gold_ns}.dim_customer_info", f"{gold_ns}.dim_product_info"
        ),
    }
    for name, body in views.items():
        spark.sql(f"CREATE OR REPLACE VIEW {name} AS {body}")
    return list(views)
