"""Analyses of customers, products, sources and runs, against rows worked out by hand."""

import datetime as dt
from decimal import Decimal

import pytest

from builders import D, M, TS, raw, table
from plans import plan_text
from strata.operators import customers, deliveries, products, profiling, quality


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=repr)


def in_any_order(*rows):
    return sorted(rows, key=repr)


def sale(order, day=None, product="P1", qty=1, price="10.00", **more):
    return dict(ord_id=order, prd_key=product, qty=qty, unit_price=price and M(price), order_date=day and TS(f"{day} 08:00:00"), **more)


def test_customer_history_joins_spans(spark):
    versions = [
        dict(cust_key="C1", cust_id=5, cust_create_date=TS("2021-01-01 00:00:00"), cust_gender="f "),
        dict(cust_key="c1 ", cust_id=2, cust_create_date=TS("2020-01-01 00:00:00"), cust_firstname=" Ann "),
        dict(cust_key="C1", cust_id=9),
        dict(cust_key="C1", cust_id=3, cust_create_date=TS("2020-01-01 00:00:00")),
        dict(cust_key="C2", cust_id=1), dict(cust_key="C2", cust_id=1), dict(cust_id=7),
    ]
    found = customers.customer_history(table(spark, "crm_cust_info", versions)).select("cust_key", "version", "customer_id", "first_name", "gender", "valid_from", "valid_to", "is_current")
    old, new = dt.datetime(2020, 1, 1), dt.datetime(2021, 1, 1)
    assert rows_of(found) == in_any_order(
        ("C1", 1, 9, None, "Unknown", None, old, False), ("c1 ", 2, 2, "Ann", "Unknown", old, old, False), ("C1", 3, 3, None, "Unknown", old, new, False),
        ("C1", 4, 5, None, "Female", new, None, True), ("C2", 1, 1, None, "Unknown", None, None, True),
    )


def test_reorder_scores_learn_from_the_same_season_of_earlier_years(spark):
    orders = [("A", "2021-03-01"), ("A", "2021-04-10"), ("B", "2022-06-01"), ("C", "2021-06-01"), ("C", "2021-07-10"), (None, "2021-07-10"), ("D", None), ("E", "2022-07-01")]
    sales = wide(spark, [(customer, day, 1, None) for customer, day in orders])
    found = {tuple(r)[:3]: r["reorder_probability"] for r in customers.reorder_scores(sales, dt.date(2022, 4, 2), dt.date(2022, 7, 1)).collect()}
    # A year before the first date, A ordered again: (1 + 1) / (1 + 2). A year before the second, C did and A didn't: (1 + 1) / (2 + 2).
    # B's habit then was that of C, whose one case weighs 1 against 20.
    expected = {("A", False, False): 2 / 3, ("C", False, False): 2 / 3, ("A", True, None): 1 / 2, ("B", True, None): 11 / 21, ("C", True, None): 1 / 2}
    assert found == pytest.approx(expected)


def wide(spark, rows):
    return spark.createDataFrame([(c, D(day) if day else None, q, p and M(p)) for c, day, q, p in rows], "cust_key string, order_date date, qty int, unit_price decimal(10,2)")


def test_concentration_shares_ranks_and_sums_among_ties(spark):
    sales = wide(spark, [("A", None, 3, "10"), ("A", None, 2, "10"), ("B", None, 3, "10"), ("C", None, 3, "10"), ("D", None, -1, "10"), ("E", None, 1, None), (None, None, 9, "9")])
    total = [(r[0], int(r[1]), r[2], int(r[3]), round(r[4], 6), round(r[5], 6)) for r in rows_of(customers.customer_concentration(sales))]
    assert total == [("A", 50, 1, 50, 0.5, 0.5), ("B", 30, 2, 110, 0.3, 1.1), ("C", 30, 2, 110, 0.3, 1.1), ("D", -10, 4, 100, -0.1, 1.0)]
    nothing = customers.customer_concentration(wide(spark, [("A", None, 1, "5"), ("B", None, -1, "5")])).collect()
    assert {(r["sales_share"], r["cumulative_share"]) for r in nothing} == {(None, None)}
    assert customers.customer_concentration(wide(spark, [])).collect() == []


def test_cohorts_begin_with_all_their_customers(spark):
    sales = wide(spark, [("A", "2020-01-31", 1, "10"), ("A", "2020-01-02", 1, None), ("A", "2020-03-01", 1, None), ("B", "2020-01-09", 2, "10"), ("C", "2020-03-05", 0, "1"), ("C", None, 5, "1"), (None, "2020-01-01", 1, "1")])
    assert rows_of(customers.cohort_retention(sales)) == in_any_order(
        ("2020-01", 0, 2, 2, 1.0, Decimal("30.00")), ("2020-01", 2, 2, 1, 0.5, None), ("2020-03", 0, 1, 1, 1.0, Decimal("0.00"))
    )


def test_orphans_lead_to_the_only_owner_of_an_id(spark):
    known = [
        dict(cust_key="A", cust_id=1, cust_create_date=TS("2020-01-01 00:00:00")), dict(cust_key="a ", cust_id=2, cust_create_date=TS("2021-01-01 00:00:00")),
        dict(cust_key="B", cust_id=3, cust_create_date=TS("2021-01-01 00:00:00")), dict(cust_key="B", cust_id=8), dict(cust_key="C", cust_id=4, cust_create_date=TS("2021-01-01 00:00:00")), dict(cust_key="C", cust_id=8), dict(cust_id=5),
    ]
    lines = [sale(1, cust_id=1), sale(2, cust_id=1, price=None), sale(3, cust_id=2), sale(4, cust_id=8), sale(5, cust_id=5), sale(6, price=None)]
    found = customers.orphan_sales_recovery(table(spark, "crm_cust_info", known), table(spark, "crm_sales_details", lines))
    assert rows_of(found) == in_any_order((1, 2, Decimal("10.00"), 1, "a "), (8, 1, Decimal("10.00"), 2, None), (5, 1, Decimal("10.00"), 0, None), (None, 1, None, 0, None))


def test_profit_takes_the_cost_of_the_day(spark):
    versions = [
        dict(prd_key="P1", prd_id=1, prd_launch_date=D("2020-01-01"), prd_cost=M("2.00"), prd_category="Old"),
        dict(prd_key="p1 ", prd_id=2, prd_launch_date=D("2021-01-01"), prd_cost=M("3.00"), prd_category="TV"),
        dict(prd_key="P1", prd_id=1, prd_launch_date=D("2021-01-01"), prd_cost=M("9.00")), dict(prd_key="P1", prd_id=9, prd_cost=M("7.00")),
        dict(prd_key="P2", prd_id=3, prd_category="TV"), dict(prd_id=4, prd_cost=M("1.00")),
    ]
    lines = [
        sale(1, "2019-12-31"), sale(2, "2020-12-31"), sale(3, "2020-06-01", qty=2), sale(4, "2020-06-01", qty=None), sale(5, "2021-01-01"), sale(6, product="P1 "),
        sale(7, "2021-05-05", product="P2"), sale(8, "2021-05-05", product="P9"), sale(9, "2021-05-05", product=None),
    ]
    found = products.profit_at_historic_cost(table(spark, "crm_prd_info", versions), table(spark, "crm_sales_details", lines))
    assert rows_of(found) == in_any_order(
        (2019, "TV", M("7.00"), M("7.00"), 0), (2020, "TV", M("21.00"), M("24.00"), 3), (2021, "TV", M("7.00"), M("7.00"), 0), (None, "TV", M("7.00"), M("7.00"), 0), (2021, None, None, None, 0)
    )


@pytest.mark.parametrize("block", [1, 1000])
def test_pairs_of_products_per_order(spark, monkeypatch, block):
    monkeypatch.setattr(products, "BASKET_BLOCK", block)
    baskets = {1: ["A", "B", "a ", "C"], 2: ["A", "B"], 3: ["A"], 4: [" a", None], None: ["A", "C"]}
    lines = [sale(order, product=p) for order, items in baskets.items() for p in items * 2]
    found = products.products_bought_together(table(spark, "crm_sales_details", lines))
    assert rows_of(found) == [("A", "B", 2, 3, 2, 2 * 4 / 6), ("A", "C", 1, 3, 1, 4 / 3), ("B", "C", 1, 2, 1, 2.0)]


def test_bridge_splits_changes_and_cuts_the_year_before(spark):
    lines = [
        sale(1, "2019-12-31", qty=3, price="1.00"), sale(2, "2020-01-10", qty=2, price="1.25"), sale(3, "2020-11-01", qty=5, price="9.00"), sale(4, "2021-02-01", qty=3, price="2.00"),
        sale(5, "2020-01-01", product="P2"), sale(6, "2021-01-01", product="P3", qty=-1), sale(7, "2021-01-01", price=None), sale(8),
    ]
    found = products.price_volume_bridge(table(spark, "crm_sales_details", lines))
    assert rows_of(found) == in_any_order(
        (2020, "P1", M("47.50"), 7, M("3.00"), 3, M("4.00"), M("40.50")), (2020, "P2", M("10.00"), 1, M("0.00"), 0, M("10.00"), M("0.00")),
        (2021, "P1", M("6.00"), 3, M("2.50"), 2, M("1.25"), M("2.25")), (2021, "P2", M("0.00"), 0, M("10.00"), 1, M("-10.00"), M("0.00")),
        (2021, "P3", M("-10.00"), -1, M("0.00"), 0, M("-10.00"), M("0.00")),
    )


def seasonal_lines(last: str, changed: int = 0):
    """Made-up sales of two products over three and a half years: December sells twice as much as other months."""
    days = [dt.date(2018 + m // 12, m % 12 + 1, 15) for m in range(60)]
    return [
        sale(n, str(day), product, qty=(2 if day.month == 12 else 1) * (3 if product == "P1" else 1) + (changed if day >= dt.date(2021, 7, 1) else 0))
        for n, day in enumerate(days) for product in ("P1", "P2") if str(day) <= last
    ] + [sale(900, last, "P2", qty=0)]


def test_forecast_follows_the_season_and_reads_no_later_lines(spark):
    catalogue = table(spark, "crm_prd_info", [dict(prd_key="P1", prd_category="TV"), dict(prd_key="P2", prd_category="Audio")])
    forecast = lambda lines: {(r["category"], r["month"]): r for r in products.sales_forecast_by_category(catalogue, table(spark, "crm_sales_details", lines)).collect()}
    found = forecast(seasonal_lines("2022-07-30"))
    assert len(found) == 2 * 18 and {m for _, m in found} == {f"{2021 + n // 12}-{n % 12 + 1:02}" for n in range(6, 24)}
    for (category, month), r in found.items():
        expected = (2 if month.endswith("12") else 1) * (30 if category == "TV" else 10)
        assert r["is_future"] == (month > "2022-06") and r["actual_sales"] == (None if r["is_future"] else expected)
        assert r["forecast_sales"] == pytest.approx(expected)
    later = forecast(seasonal_lines("2022-07-30", changed=5))
    assert all(later[key]["forecast_sales"] == pytest.approx(r["forecast_sales"]) for key, r in found.items() if not r["is_future"])


def test_restatements_add_up(spark):
    lines = table(spark, "crm_sales_details", [sale(1, "2020-01-05"), sale(2, "2020-01-06"), sale(3, "2020-01-07", price=None), sale(4), sale(5, "2020-02-01")])
    names = {1: "a", 2: "b", 3: "c", 4: "a", 5: "gone"}
    named = lines.join(spark.createDataFrame(list(names.items()), "ord_id bigint, file_name string"), "ord_id")
    files = spark.createDataFrame([("a", TS("2020-01-31 23:00:00")), ("b", TS("2020-03-01 00:00:00")), ("c", TS("2020-02-01 00:00:00"))], "file_name string, arrived_at timestamp_ntz")
    assert rows_of(deliveries.sales_restatements(named, files)) == in_any_order(
        ("2020-01", "2020-01", 1, M("10.00"), M("10.00")), ("2020-01", "2020-02", 1, None, M("10.00")), ("2020-01", "2020-03", 1, M("10.00"), M("20.00")), (None, "2020-01", 1, M("10.00"), M("10.00"))
    )


def test_labels_have_one_standard_that_stands_for_itself(spark):
    channels = ["Online", "online ", "online", " online", "In Store", "In-Store", "b", "B", "", " ", None]
    found = profiling.label_conformance(raw(spark, sales=[sale(n, channel=c) for n, c in enumerate(channels)])).drop("row_count")
    standards = {"Online": "online", "online ": "online", "online": "online", " online": "online", "In Store": "In Store", "In-Store": "In-Store", "b": "B", "B": "B", "": "", " ": ""}
    assert rows_of(found) == in_any_order(*(("channel", value, standard, value == standard) for value, standard in standards.items()))


def test_profile_of_every_column(spark):
    lines = [sale(9, "2020-01-05", qty=-2), sale(10, "2020-01-05", qty=-2, price="9.50"), sale(10, qty=3, product="p")]
    found = {tuple(r)[:2]: tuple(r)[2:] for r in profiling.raw_column_profile(raw(spark, sales=lines)).collect()}
    assert len(found) == 36
    expected = {
        "ord_id": (3, 0, 2, 2, "9", "10"), "qty": (3, 0, 2, 2, "-2", "3"), "unit_price": (3, 0, 2, 2, "9.50", "10.00"), "prd_key": (3, 0, 2, 2, "P1", "p"),
        "order_date": (3, 1, 1, 2, "2020-01-05 08:00:00", "2020-01-05 08:00:00"), "status": (3, 3, 0, 0, None, None),
    }
    assert {c: found["crm_sales_details", c] for c in expected} == expected
    assert found["erp_cust_info", "birthdate"] == (0, 0, 0, 0, None, None)


def test_profile_counts_the_values_of_one_column_at_a_time(spark):
    plan = plan_text(profiling.raw_column_profile(raw(spark)))
    assert "Generate" not in plan and "cast(ord_id" not in plan


def test_history_passes_over_missing_counts(spark):
    day = lambda n, hour=0: dt.datetime(2024, 1, n, hour)
    history = [("r1", day(1), "a", None), ("r2", day(2), "a", 5), ("r3", day(2, 5), "a", 3), ("r4", day(3), "a", None), ("r6", day(9), "a", 4), ("r5", day(9), "a", 7), ("r1", day(1), "b", 9)]
    found = quality.dq_history_trend(spark.createDataFrame(history, "run_id string, run_at timestamp_ntz, check_name string, violations bigint"))
    assert rows_of(found.drop("run_at")) == in_any_order(
        ("r1", "a", None, None, None, None), ("r2", "a", 5, None, None, 0), ("r3", "a", 3, 5, -2, -2), ("r4", "a", None, 3, None, None), ("r5", "a", 7, 3, 4, 2), ("r6", "a", 4, 7, -3, -1), ("r1", "b", 9, None, None, 0)
    )


def test_published_runs_need_all_three_tables(spark):
    tables = ("dim_customer", "dim_product", "fact_orders")
    hour = lambda n: dt.datetime(2024, 1, 1, n)
    log = [("x", "silver", t, "Success", hour(1), n) for n, t in enumerate(tables)] + [("y", "silver", t, "Success", hour(1), n) for n, t in enumerate(tables)]
    log += [("z", "silver", t, "Success", hour(5), 1) for t in tables[:2]] + [("z", "silver", "fact_orders", "Failed", hour(6), None), ("x", "gold", "sales_analytics", "Success", hour(9), 4)]
    found = quality.silver_run_history(spark.createDataFrame(log, "run_id string, layer string, procedure_name string, status string, ended_at timestamp_ntz, row_count bigint"))
    assert rows_of(found) == [("x", hour(1), 0, 1, 2, False), ("y", hour(1), 0, 1, 2, True)]
