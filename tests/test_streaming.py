import datetime as dt
import os
from decimal import Decimal

from compare import normalized
from builders import TS, raw, table
from strata.operators import silver
from strata.plans.warehouse import Warehouse
from strata.streaming import aggregates, csv_ingest, customer_merge, fact_append, order_dedup


def order_lines(spark, n, start=0):
    rows = []
    for i in range(start, start + n):
        day = None if i % 13 == 0 else TS(f"2021-0{1 + i % 3}-{1 + i % 27:02d} 10:00:00")
        rows.append(dict(ord_id=i, ord_number=f"SO{i}", cust_id=i % 5, prd_key=f"P{i % 4}", qty=(i % 4) - 1,
                         unit_price=None if i % 11 == 0 else Decimal(f"{i % 7}.50"), order_date=day,
                         ship_date=TS("2021-01-01 00:00:00"), channel=None if i % 9 == 0 else ["Online", "Phone"][i % 2]))
    return table(spark, "crm_sales_details", rows)


def test_daily_sales_survives_restart_and_late_lines(spark, scratch):
    root = str(scratch / "daily")
    landing, out, ckpt = os.path.join(root, "in"), os.path.join(root, "out"), os.path.join(root, "ckpt")
    early = order_lines(spark, 40)
    late = order_lines(spark, 40, start=40)
    early.repartition(3).write.mode("append").parquet(landing)
    aggregates.run_to_end(aggregates.start_daily_sales(spark, landing, out, ckpt))
    late.union(early.limit(5)).repartition(2).write.mode("append").parquet(landing)
    aggregates.run_to_end(aggregates.start_daily_sales(spark, landing, out, ckpt))
    expected = aggregates.batch_aggregate(early.union(late).union(early.limit(5)), "daily")
    assert normalized(aggregates.read_daily_sales(spark, out).collect()) == normalized(expected.collect())
    quality_out = os.path.join(root, "q")
    aggregates.run_to_end(aggregates.start_quality_monitor(spark, landing, quality_out, os.path.join(root, "qckpt"), files_per_batch=2))
    expected_q = aggregates.batch_aggregate(early.union(late).union(early.limit(5)), "quality")
    assert normalized(aggregates.read_quality_by_month(spark, quality_out).collect()) == normalized(expected_q.collect())


def test_csv_files_load_once(spark, scratch):
    root = str(scratch / "csvstream")
    wh = Warehouse(os.path.join(root, "wh"))
    landing, ckpt = os.path.join(root, "in"), os.path.join(root, "ckpt")
    # Made-up export files; the second repeats the first's name and content.
    f1 = [("erp_cust_info_000001.csv", 1, "cust_key,birthdate"), ("erp_cust_info_000001.csv", 2, "C1,1990-01-01")]
    f2 = [("erp_locations_000002.csv", 1, "h"), ("erp_locations_000002.csv", 2, "C1,1 Main St,Town,ON,A1A 1A1,Canada\r")]
    schema = "file_name string, line_no long, line string"
    spark.createDataFrame(f1, schema).coalesce(1).write.mode("append").parquet(landing)
    aggregates.run_to_end(csv_ingest.start_csv_ingest(spark, landing, wh, ckpt))
    spark.createDataFrame(f1 + f2, schema).coalesce(1).write.mode("append").parquet(landing)
    aggregates.run_to_end(csv_ingest.start_csv_ingest(spark, landing, wh, ckpt))
    outcomes = sorted((r["file_name"], r["loaded_rows"]) for r in csv_ingest.file_outcomes(spark, wh).collect())
    assert outcomes == [("erp_cust_info_000001.csv", 1), ("erp_locations_000002.csv", 1)]
    assert spark.read.parquet(wh.path("bronze", "erp_cust_info")).count() == 1
    assert spark.read.parquet(wh.path("bronze", "erp_locations")).first()["country"] == "Canada"


def test_fact_append_equals_batch_fact(spark, scratch):
    root = str(scratch / "factstream")
    lines = order_lines(spark, 60)
    r = raw(spark, customers=[dict(cust_id=i, cust_key=f"C{i}", cust_create_date=TS("2020-01-01 00:00:00")) for i in range(4)],
            products=[dict(prd_id=1, prd_key="p1 ", prd_cost=Decimal("1.00"))], sales=[])
    dc, dp = silver.build_dim_customer(r), silver.build_dim_product(r)
    landing, out, ckpt = os.path.join(root, "in"), os.path.join(root, "out"), os.path.join(root, "ckpt")
    lines.limit(30).write.mode("append").parquet(landing)
    aggregates.run_to_end(fact_append.start_fact_append(spark, landing, dc, dp, out, ckpt))
    lines.subtract(lines.limit(30)).write.mode("append").parquet(landing)
    aggregates.run_to_end(fact_append.start_fact_append(spark, landing, dc, dp, out, ckpt))
    got = fact_append.read_fact(spark, out).select(*silver.FACT_COLUMNS)
    expected = silver.silver_fact_orders(lines, dc, dp).select(*silver.FACT_COLUMNS)
    assert normalized(got.collect()) == normalized(expected.collect())


def test_customer_merge_ends_where_a_full_build_does(spark, scratch):
    customers = [dict(cust_id=i, cust_key=f"K{i % 4}", cust_firstname=f"F{i}", cust_create_date=TS(f"20{10 + i % 5}-01-01 00:00:00") if i % 6 else None)
                 for i in range(20)]
    r = raw(spark, customers=customers, births=[dict(cust_key="k1", birthdate=dt.date(1990, 1, 1))])
    full = silver.build_dim_customer(r).select(*silver.DIM_CUSTOMER_COLUMNS)
    crm = r.crm_cust_info
    batches = [(f"b{i}", crm.where(crm["cust_id"] % 3 == i)) for i in range(3)]
    for order, name in ((batches, "forward"), (list(reversed(batches)) + batches[:1], "backward")):
        merge = customer_merge.CustomerMerge(Warehouse(str(scratch / f"merge_{name}")))
        for batch_id, rows in order:
            merge.apply(spark, batch_id, rows)
        assert normalized(merge.dimension(spark, r).collect()) == normalized(full.collect())
        assert len(merge.applied(spark)) == 3


def test_resent_order_lines_are_left_out_across_batches_and_restarts(spark, scratch):
    root = str(scratch / "dedup")
    landing, out, ckpt = os.path.join(root, "in"), os.path.join(root, "out"), os.path.join(root, "ckpt")
    lines = order_lines(spark, 30)
    variants = table(spark, "crm_sales_details", [dict(ord_id=1, channel="Online"), dict(ord_id=1, channel="Online "), dict(ord_id=1), dict()])
    for wave in (lines.union(lines.limit(9)), lines.union(variants).union(variants), variants):
        wave.repartition(2).write.mode("append").parquet(landing)
        aggregates.run_to_end(order_dedup.start_order_dedup(spark, landing, out, ckpt))
    assert normalized(order_dedup.read_order_lines(spark, out).collect()) == normalized(lines.union(variants).collect())


def test_a_backlog_of_order_lines_takes_few_batches(spark, scratch):
    landing, out, ckpt = (str(scratch / "backlog" / part) for part in ("in", "out", "ckpt"))
    order_lines(spark, 40).repartition(20).write.parquet(landing)
    query = order_dedup.start_order_dedup(spark, landing, out, ckpt)
    aggregates.run_to_end(query)
    assert len([p for p in query.recentProgress if p["numInputRows"]]) == 1
    assert order_dedup.read_order_lines(spark, out).count() == 40
