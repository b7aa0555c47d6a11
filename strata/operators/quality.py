"""Data-quality checks over the raw tables and the built layers.

Checks report violations and never change warehouse rows. Row-level checks
return the offending rows unchanged (plus flags), so they can be
quarantined or reviewed; summary checks return counts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions import measures as M
from strata.functions import rules
from strata.sources.raw import RawTables
from strata.sources.schemas import RAW_LAYOUTS, TEXT


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


def bronze_row_counts(raw: RawTables) -> DataFrame:
    """One (table_name, row_count) row per raw table, empty tables included."""
    return _union([t.agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(F.lit(name).alias("table_name"), "row_count") for name, t in raw.items()])


def topline_kpis(sales: DataFrame) -> DataFrame:
    """Total sales and gross profit under plain SQL NULL rules (a NULL operand drops the line)."""
    return sales.agg(
        F.sum(M.line_sales()).cast(M.MONEY_SUM).alias("total_sales"),
        F.sum(M.line_profit_strict()).cast(M.MONEY_SUM).alias("gross_profit"),
    )


def kpi_sanity(topline: DataFrame, min_margin: float = 0.05, max_margin: float = 0.60) -> DataFrame:
    """Three pass/fail checks of the topline figures against expected ranges."""
    ts = F.col("total_sales")
    gp = F.col("gross_profit")
    margin = F.when(ts.isNull() | (ts == 0), F.lit(None).cast("double")).otherwise(gp.cast("double") / ts.cast("double"))
    checks = [
        ("total_sales_positive", ts.cast("double"), ts > 0),
        ("profit_within_sales", gp.cast("double"), (gp >= 0) & (gp <= ts)),
        ("margin_in_range", margin, margin.between(min_margin, max_margin)),
    ]
    rows = (F.struct(F.lit(name).alias("check_name"), value.alias("value"), F.coalesce(passed, F.lit(False)).alias("passed")) for name, value, passed in checks)
    return topline.select(F.inline(F.array(*rows)))


def dq_duplicate_customer_ids(crm_cust_info: DataFrame) -> DataFrame:
    return (
        crm_cust_info.where(F.col("cust_id").isNotNull())
        .groupBy("cust_id")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("occurrences"),
            F.count_distinct(rules.match_key("cust_key")).cast("bigint").alias("distinct_keys"),
        )
        .where(F.col("occurrences") > 1)
    )


def dq_null_customer_ids(crm_cust_info: DataFrame) -> DataFrame:
    return crm_cust_info.where(F.col("cust_id").isNull())


def dq_product_date_ranges(crm_prd_info: DataFrame) -> DataFrame:
    return crm_prd_info.where(F.col("prd_discontinued_date") < F.col("prd_launch_date"))


def dq_order_date_sequence(crm_sales_details: DataFrame) -> DataFrame:
    ship = F.col("ship_date") < F.col("order_date")
    due = F.col("due_date") < F.col("order_date")
    return crm_sales_details.where(ship | due).select(
        "*",
        F.coalesce(ship, F.lit(False)).alias("ship_before_order"),
        F.coalesce(due, F.lit(False)).alias("due_before_order"),
    )


def dq_sales_values(crm_sales_details: DataFrame) -> DataFrame:
    bad_qty = F.col("qty").isNull() | (F.col("qty") <= 0)
    bad_price = F.col("unit_price").isNull() | (F.col("unit_price") < 0)
    return crm_sales_details.where(bad_qty | bad_price).select("*", bad_qty.alias("bad_qty"), bad_price.alias("bad_price"))


def dq_orphan_keys(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Fact lines with no customer key or a product key unknown to the product dimension."""
    keys = dim_product.select(rules.match_key("prd_key").alias("_pk")).distinct().withColumn("_known", F.lit(True))
    j = fact.join(keys, rules.match_key(fact["prd_key"]) == keys["_pk"], "left")
    out = j.select(
        "order_id",
        "order_number",
        fact["prd_key"],
        F.col("cust_key").isNull().alias("no_customer"),
        F.col("_known").isNull().alias("no_product"),
    )
    return out.where(F.col("no_customer") | F.col("no_product"))


def dq_width_violations(raw: RawTables) -> DataFrame:
    """Per raw text column: values longer than the declared width, and the longest such value.

    Each table is scanned once: every text column contributes a conditional
    count and max to one aggregate, and the results are unpivoted.
    """
    parts = []
    for name, table in raw.items():
        cols = [c for c in RAW_LAYOUTS[name].columns if c.kind == TEXT and c.width]
        aggs = []
        for c in cols:
            length = F.char_length(F.col(c.name))
            over = length > c.width
            aggs += [F.count_if(over).alias(f"n_{c.name}"), F.max(F.when(over, length)).alias(f"m_{c.name}")]
        wide = table.agg(*aggs)
        stacked = wide.select(
            F.explode(
                F.array(
                    *[
                        F.struct(F.lit(c.name).alias("column_name"), F.col(f"n_{c.name}").alias("violations"), F.col(f"m_{c.name}").alias("max_length"))
                        for c in cols
                    ]
                )
            ).alias("v")
        )
        parts.append(
            stacked.select(
                F.lit(name).alias("table_name"),
                F.col("v.column_name"),
                F.col("v.violations").cast("bigint").alias("violations"),
                F.col("v.max_length").cast("int").alias("max_length"),
            ).where(F.col("violations") > 0)
        )
    return _union(parts)


def dq_layer_reconciliation(raw: RawTables, dim_customer: DataFrame, dim_product: DataFrame, fact: DataFrame, sales: DataFrame) -> DataFrame:
    """Like-for-like counts between layers; `matched` is false where rows were dropped or multiplied."""

    def counted(df: DataFrame, **checks: str) -> DataFrame:
        """The rows of a table, counted once for all the checks that it is the source or the target of."""
        n = F.count(F.lit(1)).cast("bigint")
        sides = (F.struct(F.lit(check).alias("check_name"), *(F.when(F.lit(side == end), F.col("n")).alias(f"{end}_rows") for end in ("source", "target"))) for check, side in checks.items())
        return df.agg(n.alias("n")).select(F.inline(F.array(*sides)))

    cust_keys = raw.crm_cust_info.select(rules.match_key("cust_key").alias("k")).where(F.col("k").isNotNull()).distinct()
    prd_keys = raw.crm_prd_info.select(rules.match_key("prd_key").alias("k")).where(F.col("k").isNotNull()).distinct()
    counts = _union(
        [
            counted(cust_keys, customers="source"),
            counted(dim_customer, customers="target"),
            counted(prd_keys, products="source"),
            counted(dim_product, products="target"),
            counted(raw.crm_sales_details, sales_silver="source"),
            counted(fact, sales_silver="target", sales_gold="source"),
            counted(sales, sales_gold="target"),
        ]
    )
    both = counts.groupBy("check_name").agg(F.max("source_rows").alias("source_rows"), F.max("target_rows").alias("target_rows"))
    return both.withColumn("matched", F.col("source_rows") == F.col("target_rows"))


def data_quality_report(
    raw: RawTables,
    fact: DataFrame,
    dim_product: DataFrame,
    key_violations: DataFrame,
    reconciliation: DataFrame,
) -> DataFrame:
    """One violation count per check; every check appears, with 0 when clean."""

    def counted(name: str, df: DataFrame) -> DataFrame:
        return df.agg(F.count(F.lit(1)).cast("bigint").alias("violations")).select(F.lit(name).alias("check_name"), "violations")

    orphans = dq_orphan_keys(fact, dim_product).agg(
        F.count_if("no_customer").cast("bigint").alias("orphan_customers"),
        F.count_if("no_product").cast("bigint").alias("orphan_products"),
    )
    widths = dq_width_violations(raw).agg(F.coalesce(F.sum("violations"), F.lit(0)).cast("bigint").alias("violations"))
    return _union(
        [
            counted("null_customer_ids", dq_null_customer_ids(raw.crm_cust_info)),
            counted("duplicate_customer_ids", dq_duplicate_customer_ids(raw.crm_cust_info)),
            counted("product_date_ranges", dq_product_date_ranges(raw.crm_prd_info)),
            counted("order_date_sequence", dq_order_date_sequence(raw.crm_sales_details)),
            counted("sales_values", dq_sales_values(raw.crm_sales_details)),
            orphans.select(F.lit("orphan_customers").alias("check_name"), F.col("orphan_customers").alias("violations")),
            orphans.select(F.lit("orphan_products").alias("check_name"), F.col("orphan_products").alias("violations")),
            counted("key_violations", key_violations),
            widths.select(F.lit("width_violations").alias("check_name"), "violations"),
            counted("unreconciled_layers", reconciliation.where(~F.col("matched"))),
        ]
    )


def append_history(spark, report: DataFrame, history_path: str) -> str:
    """Append one run of check counts, stamped with a run id and time; returns the run id."""
    import datetime as dt
    import uuid

    run_id = str(uuid.uuid4())
    stamp = dt.datetime.now().replace(microsecond=0).isoformat(sep=" ")
    report.select(
        F.lit(run_id).alias("run_id"),
        F.lit(stamp).cast("timestamp_ntz").alias("run_at"),
        "check_name",
        "violations",
    ).coalesce(1).write.mode("append").parquet(history_path)
    return run_id


def read_history(spark, history_path: str, run_id: str | None = None) -> DataFrame:
    """Check counts of one run (or of every run when `run_id` is None)."""
    h = spark.read.parquet(history_path)
    if run_id is None:
        return h
    return h.where(F.col("run_id") == run_id).select("check_name", "violations")


def sales_by_order_status(crm_sales_details: DataFrame) -> DataFrame:
    """Order lines, distinct orders and sales per raw order status as written (NULL is a status).

    The fact table drops the status, so this reads the raw lines: it sizes cancelled, returned
    and on-hold business, and shows status spellings that need conforming.
    """
    return crm_sales_details.groupBy("status").agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        M.distinct_with_null(F.col("ord_id")).cast("bigint").alias("orders"),
        F.sum(M.line_sales()).cast(M.MONEY_SUM).alias("total_sales"),
    )


def dq_history_trend(history: DataFrame) -> DataFrame:
    """Each kept result of a data-quality check beside the last earlier one and the first one that has a count.

    A check's results are compared day by day, then each day takes over what the days before it
    ended with. So a check that ran for years isn't put in order by a single task.
    """
    day = F.to_date("run_at")
    counted = history.where(F.col("violations").isNotNull())
    order = F.struct("run_at", "run_id")
    first = counted.groupBy("check_name").agg(F.min_by("violations", order).alias("first"))
    closing = history.groupBy("check_name", day.alias("day")).agg(F.max_by("violations", F.when(F.col("violations").isNotNull(), order)).alias("closing"))
    days = Window.partitionBy("check_name").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    opening = closing.select("check_name", "day", F.last("closing", ignorenulls=True).over(days).alias("opening"))

    within = Window.partitionBy("check_name", "day").orderBy("run_at", "run_id").rowsBetween(Window.unboundedPreceding, -1)
    earlier = history.withColumn("day", day).withColumn("earlier", F.last("violations", ignorenulls=True).over(within))
    found = earlier.join(opening, ["check_name", "day"]).join(first, "check_name", "left").withColumn("previous_violations", F.coalesce("earlier", "opening"))
    return found.select(
        "run_id", "run_at", "check_name", "violations", "previous_violations",
        (F.col("violations") - F.col("previous_violations")).alias("change"), (F.col("violations") - F.col("first")).alias("change_since_first"),
    )


def silver_run_history(run_log: DataFrame) -> DataFrame:
    """The runs that published Silver, which takes success in all three of its tables, and which of them is current."""
    done = run_log.where("layer = 'silver' AND status = 'Success'")
    rows = {"dim_customer": "customer_rows", "dim_product": "product_rows", "fact_orders": "order_rows"}
    of = lambda table: F.col("procedure_name") == table
    per_run = done.where(F.col("procedure_name").isin(*rows)).groupBy("run_id").agg(
        F.count_distinct("procedure_name").alias("tables"), F.max("ended_at").alias("published_at"), *(F.max(F.when(of(t), F.col("row_count"))).alias(c) for t, c in rows.items())
    )
    published = per_run.where(F.col("tables") == len(rows)).drop("tables")
    latest = published.agg(F.max_by("run_id", F.struct("published_at", "run_id"))).scalar()
    return published.select("run_id", "published_at", *rows.values(), (F.col("run_id") == latest).alias("is_current"))
