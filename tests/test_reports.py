import datetime as dt
from decimal import Decimal

from strata.plans import reports
from strata.plans.context import ReportContext

SCHEMA = (
    "order_id long, cust_key string, customer_name string, province string, customer_segment string, "
    "category string, product_name string, price_tier string, order_channel string, "
    "qty int, unit_price decimal(10,2), cost decimal(10,2), order_date date"
)


def sale(spark_rows, oid, day, price, qty=1, cost=None, **kw):
    row = dict(order_id=oid, cust_key=kw.get("cust_key", "C1"), customer_name=kw.get("name", "Ann Lee"), province=kw.get("province", "ON"),
               customer_segment=kw.get("segment", "Loyal"), category=kw.get("category", "TV"), product_name=kw.get("product", "P"),
               price_tier="Budget", order_channel=kw.get("channel", "Online"), qty=qty, unit_price=Decimal(price),
               cost=None if cost is None else Decimal(cost), order_date=dt.date.fromisoformat(day))
    spark_rows.append(tuple(row[c.split()[0]] for c in SCHEMA.split(", ")))


def frame(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


SAVED = ReportContext(year=2021, excluded_years=(2020,))


def test_hidden_year_still_feeds_prior_year(spark):
    rows = []
    sale(rows, 1, "2020-06-01", "100.00")
    sale(rows, 2, "2021-06-01", "150.00")
    r = reports.card_yoy_growth(frame(spark, rows), SAVED).first()
    assert (r["total_sales"], r["prior_year_sales"], r["yoy_growth"]) == (Decimal("150.00"), Decimal("100.00"), 0.5)


def test_leap_day_sale_counts_in_prior_february(spark):
    rows = []
    sale(rows, 1, "2020-02-29", "7.00")
    sale(rows, 2, "2020-02-28", "3.00")
    sale(rows, 3, "2021-02-27", "1.00")
    sale(rows, 4, "2021-02-28", "1.00")
    ctx = ReportContext(year=2021, excluded_years=(2020,)).with_selection(month="Feb")
    r = reports.card_yoy_growth(frame(spark, rows), ctx).first()
    assert r["prior_year_sales"] == Decimal("10.00")


def test_moved_back_leap_day_is_not_counted_twice(spark):
    from strata.functions import rules
    from strata.operators.prior_year import prior_year_comparison

    rows = []
    sale(rows, 1, "2023-02-28", "5.00")
    sale(rows, 2, "2024-02-28", "1.00")
    sale(rows, 3, "2024-02-29", "1.00")
    all_rows = ReportContext()
    out = prior_year_comparison(frame(spark, rows), rules.year_month, [], all_rows.calendar_predicate(), all_rows.fact_predicate())
    got = {r["period"]: r["prior_year_sales"] for r in out.collect()}
    assert got["2024-02"] == Decimal("5.00")


def test_no_current_sales_gives_minus_one(spark):
    from strata.operators.prior_year import yoy_growth

    df = spark.createDataFrame([(None, Decimal("5.00")), (Decimal("5.00"), None), (Decimal("1.00"), Decimal("0.00"))], "t decimal(38,2), p decimal(38,2)")
    assert [r[0] for r in df.select(yoy_growth(df["t"], df["p"])).collect()] == [-1.0, 0.0, 0.0]


def test_top_customers_keeps_ties_at_the_cut(spark):
    rows = []
    profits = [20, 19, 18, 17, 16, 15, 14, 13, 12, 10, 10, 5]
    for i, p in enumerate(profits):
        sale(rows, i, "2021-03-01", str(p + 1) + ".00", cost="1.00", name=f"N{i:02d}", cust_key=f"C{i}")
    got = reports.top_customers(frame(spark, rows), SAVED).collect()
    assert len(got) == 11
    assert sorted(r["sales_rank"] for r in got) == list(range(1, 10)) + [10, 10]


def test_top_customers_are_not_ranked_in_one_task(spark):
    from plans import plan_text

    rows = []
    for i in range(30):
        sale(rows, i, "2021-03-01", f"{i % 3 + 1}.00", cost=f"{i % 3 + 1}.00", name=f"N{i:02d}", cust_key=f"C{i}")
    top = reports.top_customers(frame(spark, rows), SAVED)
    assert sorted(r["sales_rank"] for r in top.collect()) == [1] * 10 + [11] * 10 + [21] * 10
    assert "rank(" not in plan_text(top)


def test_order_in_two_categories_counts_once_in_each(spark):
    rows = []
    sale(rows, 1, "2021-03-01", "5.00", category="TV")
    sale(rows, 1, "2021-03-01", "5.00", category="Audio")
    cats = reports.orders_by_category(frame(spark, rows), SAVED).collect()
    assert sorted((r["category"], r["total_orders"], r["order_share"]) for r in cats) == [("Audio", 1, 0.5), ("TV", 1, 0.5)]
    cat = reports.product_catalogue(frame(spark, rows), SAVED).collect()
    total = [r for r in cat if r["is_total"]][0]
    assert total["total_orders"] == 1 and total["sales_rank"] is None


def test_ranks_share_ties_and_shares_add_up(spark):
    rows = []
    sale(rows, 1, "2021-03-01", "5.00", province="ON")
    sale(rows, 2, "2021-03-01", "5.00", province="on")
    sale(rows, 3, "2021-03-01", "9.00", province=None)
    got = sorted((r["province"] or "", r["sales_rank"]) for r in reports.sales_by_province(frame(spark, rows), SAVED).collect())
    assert got == [("", 1), ("ON", 2), ("on", 2)]
    seg = reports.segment_sales_by_month(frame(spark, rows), SAVED).collect()
    assert abs(sum(r["month_share"] for r in seg) - 1.0) < 1e-12


def test_slicers_and_selection(spark):
    rows = []
    sale(rows, 1, "2021-12-01", "5.00", province="ON", segment="Loyal", channel="Online")
    sale(rows, 2, "2021-12-01", "7.00", province="QC ", segment="Loyal", channel="Phone")
    sale(rows, 3, "2021-11-01", "9.00", province="QC", segment="New", channel="Phone")
    df = frame(spark, rows)
    sliced = reports.card_total_sales(df, SAVED.with_slicers(province=("ON", "QC"))).first()
    assert sliced["total_sales"] == Decimal("14.00")
    picked = reports.order_channel_breakdown(df, SAVED.with_selection(month="Dec", customer_segment="Loyal")).collect()
    assert sorted((r["order_channel"], r["total_orders"], r["orders_rank"]) for r in picked) == [("Online", 1, 1), ("Phone", 1, 1)]


def test_distributed_rank_equals_window_rank(spark):
    import random

    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from strata.operators.grouping import global_rank_desc

    rnd = random.Random(7)
    rows = [(i, None if rnd.random() < 0.1 else rnd.choice([3, 3, 3, rnd.randint(0, 500)])) for i in range(2000)]
    df = spark.createDataFrame(rows, "id int, v long")
    got = {r["id"]: r["r"] for r in global_rank_desc(df, "v", "r", buckets=8).collect()}
    want = {r["id"]: r["r"] for r in df.withColumn("r", F.rank().over(Window.orderBy(F.col("v").desc_nulls_last()))).collect()}
    assert got == want


def test_month_labels_sort_by_month_number(spark):
    from strata.operators.grouping import sort_by_column

    df = spark.createDataFrame([("Dec", 12), ("Apr", 4), ("Jan", 1)], "month string, month_number int")
    assert [r["month"] for r in sort_by_column(df, "month").collect()] == ["Jan", "Apr", "Dec"]


def test_report_refresh_holds_every_visual_and_the_slicers(spark):
    import json

    from conftest import data_root
    from strata.plans import jobs, pages

    data = str(data_root() / "sf0.001")
    out = jobs.report_refresh_job(spark, data)
    visuals = {r["visual"] for r in out.select("visual").distinct().collect()}
    assert visuals == set(pages.ALL_VISUALS) | {"slicers"}
    got = sorted((d["slicer"], d["value"] or "") for d in (json.loads(r["row"]) for r in out.where("visual = 'slicers'").collect()))
    want = sorted((r["slicer"], r["value"] or "") for r in jobs.slicer_values_job(spark, data).collect())
    assert got == want
    cards = [json.loads(r["row"]) for r in out.where("visual = 'card_total_sales'").collect()]
    assert len(cards) == 1
    assert cards[0]["total_sales"] == float(jobs.card_total_sales_job(spark, data).first()["total_sales"])


def test_breakdowns_add_up_to_the_total(spark):
    from conftest import data_root
    from strata.plans import jobs

    data = str(data_root() / "sf0.01")
    total = jobs.card_total_sales_job(spark, data).first()["total_sales"]
    for job in (jobs.sales_by_province_job, jobs.monthly_sales_and_margin_job, jobs.segment_sales_by_month_job):
        assert sum(r["total_sales"] for r in job(spark, data).collect()) == total
    levels = {}
    for r in jobs.sales_by_calendar_job(spark, data).collect():
        levels[r["level"]] = levels.get(r["level"], 0) + r["total_sales"]
    assert len(set(levels.values())) == 1 and len(levels) == 5


def test_distributed_rank_on_money_values(spark):
    import random
    from decimal import Decimal

    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from strata.operators.grouping import global_rank_desc

    rnd = random.Random(3)
    rows = [(i, None if rnd.random() < 0.05 else Decimal(rnd.choice(["12.50", f"{rnd.randint(0, 10**6)}.{rnd.randint(0, 99):02d}"]))) for i in range(1500)]
    df = spark.createDataFrame(rows, "id int, v decimal(38,2)")
    got = {r["id"]: r["r"] for r in global_rank_desc(df, "v", "r", buckets=16).collect()}
    want = {r["id"]: r["r"] for r in df.withColumn("r", F.rank().over(Window.orderBy(F.col("v").desc_nulls_last()))).collect()}
    assert got == want


def test_prior_year_covers_all_of_it_when_the_data_end_early(spark):
    rows = []
    sale(rows, 1, "2020-03-01", "10.00")
    sale(rows, 2, "2020-11-01", "90.00")
    sale(rows, 3, "2021-06-30", "150.00")
    sale(rows, 4, "2019-06-30", "1.00")
    r = reports.card_yoy_growth(frame(spark, rows), SAVED).first()
    assert tuple(r) == (Decimal("150.00"), Decimal("100.00"), 0.5)


def test_months_and_segments_without_quantities_stay(spark):
    rows = []
    sale(rows, 1, "2021-01-05", "10.00", segment="New")
    sale(rows, 2, "2021-01-06", "10.00", qty=None, segment="Loyal")
    sale(rows, 3, "2021-02-05", "10.00", qty=None, segment="Loyal")
    df = frame(spark, rows)
    assert sorted((r["month"], r["total_sales"]) for r in reports.monthly_sales_and_margin(df, SAVED).collect()) == [("Feb", None), ("Jan", Decimal("10.00"))]
    assert {r["month"] for r in reports.monthly_price_vs_customer_spend(df, SAVED).collect()} == {"Jan", "Feb"}
    found = {(r["month"], r["customer_segment"]): r["month_share"] for r in reports.segment_sales_by_month(df, SAVED).collect()}
    assert found == {("Jan", "New"): 1.0, ("Jan", "Loyal"): None, ("Feb", "Loyal"): None}


def test_catalogue_without_sales_has_its_total_row(spark):
    rows = []
    sale(rows, 1, "2019-01-05", "10.00")
    assert [tuple(r) for r in reports.product_catalogue(frame(spark, rows), SAVED).collect()] == [(None, None, True, None, 0, None)]
