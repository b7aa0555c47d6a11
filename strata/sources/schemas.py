"""Declared layouts of the five raw (Bronze) tables.

Each raw table mirrors one CSV export of the CRM or ERP system. Columns are
bound by position, so the order below is the order of the fields in a file.
Text columns carry the width the warehouse declares for them; values longer
than that cannot be stored and are reported by the width check.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# Column kinds used by the CSV parser and by the typed readers.
TEXT = "text"
BIGINT = "bigint"
INT = "int"
MONEY = "money"
DATE = "date"
DATETIME = "datetime"

SPARK_TYPES = {
    TEXT: T.StringType(),
    BIGINT: T.LongType(),
    INT: T.IntegerType(),
    MONEY: T.DecimalType(10, 2),
    DATE: T.DateType(),
    DATETIME: T.TimestampNTZType(),
}


@dataclass(frozen=True)
class Column:
    name: str
    kind: str
    width: int | None = None


@dataclass(frozen=True)
class Layout:
    name: str
    columns: tuple[Column, ...]

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, SPARK_TYPES[c.kind], True) for c in self.columns])


# The five raw layouts, in file field order, with declared text widths (characters).
CRM_CUST_INFO = Layout(
    "crm_cust_info",
    (
        Column("cust_id", BIGINT),
        Column("cust_key", TEXT, 35),
        Column("cust_firstname", TEXT, 100),
        Column("cust_lastname", TEXT, 100),
        Column("cust_email", TEXT, 120),
        Column("cust_phone", TEXT, 20),
        Column("cust_gender", TEXT, 10),
        Column("cust_create_date", DATETIME),
    ),
)

CRM_PRD_INFO = Layout(
    "crm_prd_info",
    (
        Column("prd_id", BIGINT),
        Column("prd_key", TEXT, 35),
        Column("prd_name", TEXT, 150),
        Column("prd_category", TEXT, 50),
        Column("prd_subcategory", TEXT, 50),
        Column("prd_cost", MONEY),
        Column("prd_list_price", MONEY),
        Column("prd_launch_date", DATE),
        Column("prd_discontinued_date", DATE),
    ),
)

CRM_SALES_DETAILS = Layout(
    "crm_sales_details",
    (
        Column("ord_id", BIGINT),
        Column("ord_number", TEXT, 35),
        Column("cust_id", BIGINT),
        Column("prd_key", TEXT, 35),
        Column("qty", INT),
        Column("unit_price", MONEY),
        Column("order_date", DATETIME),
        Column("ship_date", DATETIME),
        Column("due_date", DATETIME),
        Column("channel", TEXT, 20),
        Column("status", TEXT, 20),
    ),
)

ERP_CUST_INFO = Layout(
    "erp_cust_info",
    (
        Column("cust_key", TEXT, 35),
        Column("birthdate", DATE),
    ),
)

ERP_LOCATIONS = Layout(
    "erp_locations",
    (
        Column("cust_key", TEXT, 35),
        Column("street_address", TEXT, 150),
        Column("city", TEXT, 50),
        Column("province", TEXT, 10),
        Column("postal_code", TEXT, 10),
        Column("country", TEXT, 50),
    ),
)

RAW_LAYOUTS: dict[str, Layout] = {
    layout.name: layout
    for layout in (CRM_CUST_INFO, CRM_PRD_INFO, CRM_SALES_DETAILS, ERP_CUST_INFO, ERP_LOCATIONS)
}

RAW_TABLE_NAMES: tuple[str, ...] = tuple(RAW_LAYOUTS)
