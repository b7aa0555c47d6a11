import datetime as dt

from pyspark.sql import functions as F

from builders import D, M
from strata.functions import measures
from strata.functions import rules

AS_OF = dt.date(2025, 2, 28)


def _one(spark, schema, rows, expr):
    df = spark.createDataFrame(rows, schema)
    return [r[0] for r in df.select(expr.alias("v")).collect()]


def test_gender_spellings(spark):
    got = _one(spark, "g string", [("MALE",), ("f ",), (" M",), (None,), ("male",), ("Female",), ("x",), ("",)], rules.standardize_gender("g"))
    assert got == ["Male", "Female", "Unknown", "Unknown", "Male", "Female", "Unknown", "Unknown"]


def test_age_uses_completed_years_and_group_uses_year_boundaries(spark):
    rows = [(D("2000-12-31"),), (D("2000-02-29"),), (None,), (D("1970-03-01"),)]
    ages = _one(spark, "b date", rows, rules.customer_age("b", AS_OF))
    groups = _one(spark, "b date", rows, rules.age_group("b", AS_OF))
    assert ages == [24, 25, None, 54]
    assert groups == ["25-34", "25-34", "Unknown", "55+"]


def test_segments_by_calendar_year(spark):
    rows = [(dt.datetime(2024, 1, 1),), (dt.datetime(2023, 12, 31),), (dt.datetime(2022, 1, 1),), (dt.datetime(2021, 12, 31),), (None,)]
    got = _one(spark, "c timestamp_ntz", rows, rules.customer_segment("c", dt.date(2025, 2, 28)))
    assert got == ["New", "Regular", "Regular", "Loyal", "Loyal"]


def test_tenure_days_and_years(spark):
    rows = [(dt.datetime(2024, 2, 28, 23, 59),), (None,)]
    assert _one(spark, "c timestamp_ntz", rows, rules.tenure_days("c", AS_OF)) == [366, None]
    assert _one(spark, "c timestamp_ntz", rows, rules.tenure_years("c", AS_OF)) == [M("1.00"), None]


def test_price_tier_bounds_are_strict(spark):
    rows = [(M(x),) if x else (None,) for x in ["1000.00", "1000.01", "1500.00", "2000.00", "2000.01", None]]
    got = _one(spark, "p decimal(10,2)", rows, rules.price_tier("p"))
    assert got == ["Budget", "Mid-Range", "Mid-Range", "Premium", "Luxury", "Budget"]


def test_active_flag_and_display_name(spark):
    assert _one(spark, "d date", [(D("2099-01-01"),), (None,)], rules.is_active("d")) == [False, True]
    got = _one(spark, "a string, b string", [(None, "Lee"), (None, None), ("Ann ", None)], rules.display_name("a", "b"))
    assert got == ["Lee", "", "Ann"]


def test_key_matching_ignores_case_and_trailing_spaces(spark):
    got = _one(spark, "k string", [("cust01 ",), (" CUST01",)], rules.match_key("k"))
    assert got == ["CUST01", " CUST01"]


def test_divide(spark):
    df = spark.createDataFrame([(None, 0), (5, None), (5, 0), (6, 3)], "a int, b int")
    got = [r[0] for r in df.select(measures.divide(F.col("a"), F.col("b"))).collect()]
    assert got == [None, 0.0, 0.0, 2.0]


def test_two_gross_profit_rules(spark):
    from strata.operators.grouping import measures_by
    from strata.operators.quality import topline_kpis

    rows = [(1, "A", 2, M("10"), M("6")), (2, "A", 1, M("5"), None)]
    sales = spark.createDataFrame(rows, "order_id long, cust_key string, qty int, unit_price decimal(10,2), cost decimal(10,2)")
    m = measures_by(sales, [], ["total_sales", "gross_profit"]).first()
    q = topline_kpis(sales).first()
    assert (m["total_sales"], m["gross_profit"]) == (M("25.00"), M("13.00"))
    assert (q["total_sales"], q["gross_profit"]) == (M("25.00"), M("8.00"))


def test_distinct_customers_count_null_once(spark):
    from strata.operators.grouping import measures_by

    rows = [(1, "A", 1, M("1"), None), (2, "A", 1, M("1"), None), (3, None, 1, M("1"), None), (4, None, 1, M("1"), None)]
    sales = spark.createDataFrame(rows, "order_id long, cust_key string, qty int, unit_price decimal(10,2), cost decimal(10,2)")
    assert measures_by(sales, [], ["unique_customers"]).first()["unique_customers"] == 2


def test_margin_of_zero_sales_and_of_no_rows(spark):
    from strata.operators.grouping import measures_by

    schema = "order_id long, cust_key string, qty int, unit_price decimal(10,2), cost decimal(10,2)"
    zero = spark.createDataFrame([(1, "A", 1, M("5"), M("1")), (2, "A", -1, M("5"), M("1"))], schema)
    empty = spark.createDataFrame([], schema)
    assert measures_by(zero, [], ["profit_margin"], drop_all_null=False).first()["profit_margin"] == 0.0
    assert measures_by(empty, [], ["profit_margin"], drop_all_null=False).first()["profit_margin"] is None
