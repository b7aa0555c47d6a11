import datetime as dt

import pytest

from builders import D, M, TS, raw
from strata.operators import gold, silver
from strata.operators.gold_views import customer_info_sql, product_info_sql

AS_OF = dt.date(2025, 7, 1)


def cust(cid, key, created=None, first="Ann", last="Lee", gender="F"):
    return dict(cust_id=cid, cust_key=key, cust_firstname=first, cust_lastname=last, cust_gender=gender, cust_create_date=created)


def test_latest_version_wins_and_null_dates_lose(spark):
    r = raw(
        spark,
        customers=[
            cust(1, "C1", TS("2020-01-01 00:00:00")),
            cust(2, "C1", None),
            cust(3, "c1 ", TS("2019-01-01 00:00:00")),
            cust(4, "C2", TS("2021-05-05 10:00:00")),
            cust(5, "C2", TS("2021-05-05 10:00:00")),
        ],
    )
    dim = {r["cust_key"]: r["customer_id"] for r in silver.build_dim_customer(r).collect()}
    assert dim == {"C1": 1, "C2": 5}


def test_dedup_does_not_depend_on_input_order(spark):
    rows = [cust(i, f"K{i % 3}", TS(f"2020-01-0{1 + i % 2} 00:00:00"), first=f"F{i}") for i in range(12)]
    a = silver.build_dim_customer(raw(spark, customers=rows)).collect()
    b = silver.build_dim_customer(raw(spark, customers=list(reversed(rows)))).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


def test_names_are_trimmed_and_erp_attributes_attached(spark):
    r = raw(
        spark,
        customers=[cust(1, "C1", TS("2020-01-01 00:00:00"), first="  Ann ", last=" Lee", gender=" M")],
        births=[dict(cust_key="c1", birthdate=D("1990-01-01"))],
        locations=[dict(cust_key="C1 ", province="ON", country="Canada")],
    )
    row = silver.build_dim_customer(r).first()
    assert (row["first_name"], row["last_name"], row["gender"]) == ("Ann", "Lee", "Unknown")
    assert (row["birthdate"], row["province"], row["country"]) == (D("1990-01-01"), "ON", "Canada")


def test_repeated_erp_match_fails_the_build(spark):
    r = raw(
        spark,
        customers=[cust(1, "C1", TS("2020-01-01 00:00:00"))],
        locations=[dict(cust_key="C1", province="ON"), dict(cust_key="c1", province="QC")],
    )
    with pytest.raises(silver.BuildFailed):
        silver.build_dim_customer(r)
    violations = silver.primary_key_check(r).collect()
    assert [(v["table_name"], v["key_value"], v["occurrences"]) for v in violations] == [("dim_customer", "C1", 2)]
    assert silver.or_empty(silver.build_dim_customer, r).count() == 0


def test_null_keys_are_reported_with_their_raw_rows(spark):
    r = raw(spark, customers=[cust(1, None), cust(1, None), cust(2, "C2")], products=[dict(prd_id=1, prd_key=None)])
    got = sorted((v["table_name"], v["key_value"], v["occurrences"]) for v in silver.primary_key_check(r).collect())
    assert got == [("dim_customer", None, 2), ("dim_product", None, 1)]


def _sale(oid, cid, key, qty=1, price="10.00", date="2021-03-01 10:00:00"):
    return dict(ord_id=oid, ord_number=f"SO{oid}", cust_id=cid, prd_key=key, qty=qty, unit_price=M(price), order_date=TS(date), channel="Online")


def test_fact_keeps_orphans_and_repeats_shared_ids(spark):
    r = raw(
        spark,
        customers=[
            cust(1, "C1", TS("2020-01-01 00:00:00")),
            cust(7, "C1", TS("2019-01-01 00:00:00")),
            cust(2, "C2", TS("2020-01-01 00:00:00"), first=None, last=None),
            cust(2, "C3", TS("2020-01-01 00:00:00")),
        ],
        products=[dict(prd_id=1, prd_key="P1", prd_cost=M("4.00"), prd_list_price=M("2000.00"))],
        sales=[_sale(10, 7, "p1 "), _sale(11, 2, "P1"), _sale(12, 99, "PX"), _sale(13, None, None)],
    )
    dim_c = silver.build_dim_customer(r)
    dim_p = silver.build_dim_product(r)
    fact = silver.silver_fact_orders(r.crm_sales_details, dim_c, dim_p)
    got = sorted((f["order_id"], f["cust_key"] or "", str(f["cost"])) for f in fact.collect())
    assert got == [(10, "", "4.00"), (11, "C2", "4.00"), (11, "C3", "4.00"), (12, "", "None"), (13, "", "None")]
    wide = gold.sales_analytics(r, AS_OF)
    names = sorted((w["order_id"], w["customer_name"], w["price_tier"]) for w in wide.collect())
    assert names == [(10, "", "Premium"), (11, "", "Premium"), (11, "Ann Lee", "Premium"), (12, "", None), (13, "", None)]


def test_fused_wide_table_equals_layered_build(spark):
    from compare import normalized

    r = raw(
        spark,
        customers=[cust(1, "C1", TS("2020-01-01 00:00:00")), cust(2, "c2", None, gender="male")],
        products=[dict(prd_id=1, prd_key="P1", prd_cost=M("4.00"), prd_list_price=M("1500.00"), prd_category="TV")],
        sales=[_sale(10, 1, "P1"), _sale(11, 2, "p1"), _sale(12, 3, "P2"), _sale(12, 3, "P2")],
        births=[dict(cust_key="C1", birthdate=D("2000-02-29"))],
    )
    dc, dp = silver.build_dim_customer(r), silver.build_dim_product(r)
    layered = gold.gold_sales_analytics(
        silver.silver_fact_orders(r.crm_sales_details, dc, dp), gold.gold_dim_customer_info(dc, AS_OF), gold.gold_dim_product_info(dp)
    )
    fused = gold.sales_analytics(r, AS_OF)
    assert layered.columns == fused.columns == list(gold.SALES_COLUMNS)
    assert normalized(layered.collect()) == normalized(fused.collect())


def test_sql_views_equal_dataframe_views(spark):
    from compare import normalized

    r = raw(
        spark,
        customers=[cust(1, "C1", TS("2024-02-28 00:00:00")), cust(2, "C2", None), cust(3, "C3", TS("2021-12-31 08:00:00"))],
        products=[dict(prd_id=i, prd_key=f"P{i}", prd_list_price=M(p) if p else None) for i, p in enumerate(["1000.00", "2000.01", None])],
        births=[dict(cust_key="C1", birthdate=D("2000-12-31")), dict(cust_key="C3", birthdate=D("2004-02-29"))],
    )
    dc = silver.build_dim_customer(r)
    dp = silver.build_dim_product(r)
    dc.createOrReplaceTempView("t_dim_customer")
    dp.createOrReplaceTempView("t_dim_product")
    sql_c = spark.sql(customer_info_sql("t_dim_customer", AS_OF))
    sql_p = spark.sql(product_info_sql("t_dim_product"))
    assert normalized(sql_c.collect()) == normalized(gold.gold_dim_customer_info(dc, AS_OF).collect())
    assert normalized(sql_p.collect()) == normalized(gold.gold_dim_product_info(dp).collect())
    assert sql_c.columns == gold.gold_dim_customer_info(dc, AS_OF).columns


def test_product_dedup_and_active_flag(spark):
    r = raw(
        spark,
        products=[
            dict(prd_id=1, prd_key="P1", prd_launch_date=D("2020-01-01"), prd_discontinued_date=D("2099-01-01")),
            dict(prd_id=2, prd_key="p1", prd_launch_date=None),
            dict(prd_id=3, prd_key="P2", prd_launch_date=D("2020-01-01")),
            dict(prd_id=4, prd_key="P2", prd_launch_date=D("2020-01-01")),
        ],
    )
    got = sorted((p["prd_key"], p["product_id"], p["is_active"]) for p in silver.build_dim_product(r).collect())
    assert got == [("P1", 1, False), ("P2", 4, True)]
