"""Plan shape of the main jobs, and the accuracy of the approximate counts."""

import pytest
from pyspark.sql import functions as F

from conftest import data_root
from plans import plan_text
from strata.operators import approx
from strata.operators.grouping import measures_by
from strata.plans import jobs

REPORT_JOBS = ["sales_by_province", "kpi_measures_by_group", "top_customers", "yoy_growth_by_month", "card_yoy_growth", "sliced_kpi_cards", "dq_width_violations", "dq_layer_reconciliation", "product_catalogue"]


@pytest.mark.parametrize("name", REPORT_JOBS)
def test_no_python_udfs_or_cartesian_products(spark, name):
    plan = plan_text(getattr(jobs, f"{name}_job")(spark, str(data_root() / "sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


@pytest.mark.parametrize("name, scans", [("kpi_measures_by_group", 1), ("kpi_sanity", 1), ("dq_layer_reconciliation", 3)])
def test_order_lines_are_read_once_for_each_table_built_from_them(spark, name, scans):
    plan = plan_text(getattr(jobs, f"{name}_job")(spark, str(data_root() / "sf0.001")))
    assert plan.count("/crm_sales_details.parquet]") == scans


def test_order_lines_are_added_up_before_they_count_towards_a_total(spark):
    """Copying every line for each distinct count and the total fills a task's memory."""
    tree = plan_text(jobs.kpi_measures_by_group_job(spark, str(data_root() / "sf0.001"))).split("\n\n")[0]
    assert "Aggregate" in tree[tree.rindex("Expand") : tree.index("Join")]


def test_orders_and_customers_of_several_groups_count_once_in_the_total(spark):
    lines = [
        # order, customer, province, tier, quantity
        (1, "A", "ON", "Low", 1),
        (1, "A", "ON", "Low", 2),
        (1, "A", "ON", "High", 1),
        (1, "B", None, "Low", 1),
        (2, "A", "ON", "Low", 1),
        (None, "A", "ON", "Low", 4),
        (None, None, "ON", "High", 5),
        (None, None, None, None, None),
    ]
    sales = spark.createDataFrame(lines, "order_id long, cust_key string, province string, price_tier string, qty int")
    sales = sales.select("*", F.lit(2).cast("decimal(10,2)").alias("unit_price"), F.lit(1).cast("decimal(10,2)").alias("cost"), F.lit("c").alias("category"))
    out = measures_by(sales, ["province", "price_tier"], ["total_orders", "unique_customers", "total_qty", "total_sales", "line_count"], totals=True)
    rows = {(r["province"], r["price_tier"], r["is_total"]): tuple(r)[3:] for r in out.collect()}
    assert rows == {
        ("ON", "Low", False): (3, 1, 8, 16, 4),
        ("ON", "High", False): (2, 2, 6, 12, 2),
        (None, "Low", False): (1, 1, 1, 2, 1),
        (None, None, False): (1, 1, None, None, 1),
        (None, None, True): (3, 3, 15, 30, 8),
    }


def test_year_filter_reaches_the_scan(spark):
    plan = plan_text(jobs.sales_by_province_job(spark, str(data_root() / "sf0.001")))
    assert "PushedFilters: [IsNotNull(order_date), GreaterThanOrEqual(order_date,2021-01-01T00:00)" in plan
    assert "ReadSchema: struct<cust_id:bigint,prd_key:string,qty:int,unit_price:decimal(10,2),order_date:timestamp_ntz>" in plan


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
def test_estimates_within_five_percent(spark, sample):
    sales = jobs.wide_sales(spark, str(data_root() / sample))
    est = approx.approx_orders_by_province(sales)
    exact = sales.groupBy(F.year("order_date").cast("int").alias("order_year"), "province").agg(F.count_distinct("order_id").alias("n"))
    j = est.join(exact, [est["order_year"].eqNullSafe(exact["order_year"]), est["province"].eqNullSafe(exact["province"])], "full_outer")
    rows = j.collect()
    assert rows and all(r["approx_orders"] is not None and r["n"] is not None for r in rows)
    assert all(abs(r["approx_orders"] - r["n"]) <= 0.05 * r["n"] for r in rows)
    est_c = approx.approx_unique_customers_by_month(sales)
    exact_c = sales.where(F.col("order_date").isNotNull()).groupBy(F.date_format("order_date", "yyyy-MM").alias("year_month")).agg(
        F.count_distinct("cust_key").alias("n")
    )
    rows = est_c.join(exact_c, "year_month", "full_outer").collect()
    assert all(abs(r["approx_customers"] - r["n"]) <= 0.05 * r["n"] for r in rows)


def test_hot_customer_key_is_split_by_adaptive_execution(spark):
    """A third of the lines on one customer: with broadcast off, AQE splits that join partition."""
    from decimal import Decimal

    from builders import TS, raw
    from strata.operators import silver

    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    before = {k: spark.conf.get(k, None) for k in conf}
    try:
        for k, v in conf.items():
            spark.conf.set(k, v)
        customers = [dict(cust_id=i, cust_key=f"C{i}", cust_create_date=TS("2020-01-01 00:00:00")) for i in range(200)]
        r = raw(spark, customers=customers, products=[dict(prd_id=1, prd_key="P1", prd_cost=Decimal("1.00"))])
        sales = spark.range(20000).select(
            F.col("id").alias("ord_id"),
            F.lit("SO").alias("ord_number"),
            F.when(F.col("id") % 3 == 0, F.lit(7)).otherwise(F.col("id") % 200).alias("cust_id"),
            F.lit("P1").alias("prd_key"),
            F.lit(1).alias("qty"),
            F.lit(Decimal("2.00")).alias("unit_price"),
            F.lit(None).cast("timestamp_ntz").alias("order_date"),
            F.lit("Online").alias("channel"),
        )
        fact = silver.silver_fact_orders(sales, silver.silver_dim_customer(r), silver.silver_dim_product(r))
        rows = fact.collect()
        assert len(rows) == 20000
        assert "SortMergeJoin(skew=true) LeftOuter" in plan_text(fact)
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
