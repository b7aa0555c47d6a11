"""Sales measures as named aggregate columns.

A measure is evaluated per group and never averaged across groups: ratios
divide the group's own totals. Base aggregates are partial-aggregation
friendly (sums and exact distinct counts), and ratios are computed from them
after the aggregate, so one pass over the rows serves any set of measures.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_SUM = "decimal(38,2)"


def divide(a: Column, b: Column) -> Column:
    """Safe ratio: NULL when `a` is NULL, 0 when `b` is NULL or 0, else a / b."""
    a_d = a.cast("double")
    b_d = b.cast("double")
    return F.when(a.isNull(), F.lit(None).cast("double")).when(b.isNull() | (b_d == 0), F.lit(0.0)).otherwise(a_d / b_d)


def line_sales(qty: Column | None = None, price: Column | None = None) -> Column:
    qty = F.col("qty") if qty is None else qty
    price = F.col("unit_price") if price is None else price
    return qty * price


def line_profit(qty: Column | None = None, price: Column | None = None, cost: Column | None = None) -> Column:
    """Line gross profit with a missing price or cost taken as 0 (NULL when both are missing)."""
    qty = F.col("qty") if qty is None else qty
    price = F.col("unit_price") if price is None else price
    cost = F.col("cost") if cost is None else cost
    return F.when(
        price.isNotNull() | cost.isNotNull(),
        qty * (F.coalesce(price, F.lit(0)) - F.coalesce(cost, F.lit(0))),
    )


def line_profit_strict() -> Column:
    """Line gross profit under plain SQL rules: any NULL operand drops the line."""
    return (F.col("unit_price") - F.col("cost")) * F.col("qty")


def distinct_with_null(c: Column) -> Column:
    """Exact distinct count in which NULL counts as one more value."""
    return F.count_distinct(c) + F.coalesce(F.max(F.when(c.isNull(), F.lit(1)).otherwise(F.lit(0))), F.lit(0))


# Base aggregates: name -> aggregate column over sales rows.
def _base_aggregates() -> dict[str, Column]:
    return {
        "total_sales": F.sum(line_sales()).cast(MONEY_SUM),
        "gross_profit": F.sum(line_profit()).cast(MONEY_SUM),
        "total_qty": F.sum(F.col("qty")).cast("bigint"),
        "total_orders": distinct_with_null(F.col("order_id")).cast("bigint"),
        "unique_customers": distinct_with_null(F.col("cust_key")).cast("bigint"),
        "line_count": F.count(F.lit(1)).cast("bigint"),
        "category_count": F.count(F.col("category")).cast("bigint"),
    }


# Derived measures: name -> (base aggregates needed, expression over them).
_DERIVED: dict[str, tuple[tuple[str, ...], object]] = {
    "profit_margin": (("gross_profit", "total_sales"), lambda: divide(F.col("gross_profit"), F.col("total_sales"))),
    "sales_per_customer": (("total_sales", "unique_customers"), lambda: divide(F.col("total_sales"), F.col("unique_customers"))),
    "profit_per_customer": (("gross_profit", "unique_customers"), lambda: divide(F.col("gross_profit"), F.col("unique_customers"))),
    "avg_selling_price": (("total_sales", "total_qty"), lambda: divide(F.col("total_sales"), F.col("total_qty"))),
    "avg_order_value": (("total_sales", "total_orders"), lambda: divide(F.col("total_sales"), F.col("total_orders"))),
}

BASE_MEASURES: tuple[str, ...] = (
    "total_sales",
    "gross_profit",
    "total_qty",
    "total_orders",
    "unique_customers",
    "line_count",
    "category_count",
)
#: Measures that are 0, not NULL, where there are no rows.
COUNTS: tuple[str, ...] = ("total_orders", "unique_customers", "line_count", "category_count")
DERIVED_MEASURES: tuple[str, ...] = tuple(_DERIVED)
ALL_MEASURES: tuple[str, ...] = (
    "total_sales",
    "gross_profit",
    "total_qty",
    "total_orders",
    "unique_customers",
    "profit_margin",
    "sales_per_customer",
    "profit_per_customer",
    "avg_selling_price",
    "avg_order_value",
)


def required_bases(measures: Iterable[str]) -> list[str]:
    """Base aggregates needed to evaluate `measures`, in a stable order."""
    need: list[str] = []
    for m in measures:
        parts = _DERIVED[m][0] if m in _DERIVED else (m,)
        for p in parts:
            if p not in BASE_MEASURES:
                raise KeyError(f"unknown measure {m!r}")
            if p not in need:
                need.append(p)
    return need


def base_aggregate_columns(bases: Sequence[str]) -> list[Column]:
    aggs = _base_aggregates()
    return [aggs[b].alias(b) for b in bases]


def derived_column(measure: str) -> Column:
    if measure in _DERIVED:
        return _DERIVED[measure][1]().alias(measure)
    return F.col(measure)
