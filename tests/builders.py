"""Small hand-built raw tables for unit tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from strata.sources.raw import RawTables
from strata.sources.schemas import RAW_LAYOUTS


def D(s: str) -> dt.date:
    return dt.date.fromisoformat(s)


def TS(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


def M(s: str) -> Decimal:
    return Decimal(s)


def table(spark, name: str, rows: list[dict]):
    layout = RAW_LAYOUTS[name]
    data = [tuple(r.get(c) for c in layout.names) for r in rows]
    return spark.createDataFrame(data, layout.schema)


def raw(spark, customers=(), products=(), sales=(), births=(), locations=()) -> RawTables:
    return RawTables(
        crm_cust_info=table(spark, "crm_cust_info", list(customers)),
        crm_prd_info=table(spark, "crm_prd_info", list(products)),
        crm_sales_details=table(spark, "crm_sales_details", list(sales)),
        erp_cust_info=table(spark, "erp_cust_info", list(births)),
        erp_locations=table(spark, "erp_locations", list(locations)),
    )
