"""Products over time and together: profit at historic cost, baskets, price and volume effects, a forecast."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions import measures as M
from strata.functions import rules
from strata.operators.grouping import materialized
from strata.operators.silver import latest_products

#: Products of an order that one task pairs with all others of the order.
BASKET_BLOCK = 1000
BACK_TEST, AHEAD = 12, 6


def current_products(crm_prd_info: DataFrame) -> DataFrame:
    """Each product's current version, with its matching key as `_key`."""
    return latest_products(crm_prd_info.where(F.col("prd_key").isNotNull()))


def profit_at_historic_cost(crm_prd_info: DataFrame, crm_sales_details: DataFrame) -> DataFrame:
    """Gross profit per order year and category, at the current cost and at the cost valid on the day of the order.

    Order lines are added up by product and day first, and versions by product and launch date.
    Both are then put in one order of time per product, in which each day takes the last version
    before it. So no line is joined with every version of its product, and a best-seller has at
    most one row for each day.
    """
    day = F.to_date("order_date")
    priced = F.col("qty").isNotNull() & F.col("unit_price").isNotNull()
    lines = crm_sales_details.groupBy(rules.match_key("prd_key").alias("_key"), day.alias("day")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum(M.line_sales()).alias("sales"), F.sum(F.when(priced, F.col("qty").cast("decimal(20,0)"))).alias("qty")
    )
    versions = crm_prd_info.where("prd_key IS NOT NULL AND prd_launch_date IS NOT NULL").groupBy(rules.match_key("prd_key").alias("_key"), F.col("prd_launch_date").alias("day"))
    rest = [c for c in crm_prd_info.columns if c not in ("prd_launch_date", "prd_id")]
    launched = versions.agg(F.max(F.struct("prd_id", *rest)).getField("prd_cost").alias("cost")).select("_key", "day", F.struct("cost").alias("version"))

    # Undated lines come first and so have no version before them; a launch counts for orders of its own day.
    in_time = Window.partitionBy("_key").orderBy(F.asc_nulls_first("day"), F.col("lines").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    both = lines.unionByName(launched, allowMissingColumns=True)
    placed = both.withColumn("version", F.last("version", ignorenulls=True).over(in_time)).where("lines IS NOT NULL")
    now = current_products(crm_prd_info).select("_key", F.col("prd_category").alias("category"), F.col("prd_cost").alias("cost_now"))
    costed = placed.join(now, "_key", "left").withColumn("cost_then", F.when(F.col("version").isNull(), F.col("cost_now")).otherwise(F.col("version.cost")))
    profit = lambda cost: F.sum(F.col("sales") - F.col(cost) * F.col("qty")).cast(M.MONEY_SUM)
    repriced = F.when(~F.col("cost_now").eqNullSafe(F.col("cost_then")), F.col("lines")).otherwise(0)
    return costed.groupBy(F.year("day").alias("order_year"), "category").agg(
        profit("cost_now").alias("profit_current_cost"), profit("cost_then").alias("profit_then_cost"), F.sum(repriced).alias("repriced_lines")
    )


def products_bought_together(crm_sales_details: DataFrame) -> DataFrame:
    """Pairs of products that share an order, with how much more often they do than chance would have it.

    Repeats are removed before anything is paired. The products of a large order are dealt into
    blocks, and each block is paired with all of the order's products in a task of its own.
    """
    items = crm_sales_details.where("ord_id IS NOT NULL AND prd_key IS NOT NULL").select("ord_id", rules.match_key("prd_key").alias("product")).distinct()
    items = materialized(items)
    sizes = items.groupBy("ord_id").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    shared = items.join(sizes, "ord_id").withColumn("blocks", F.ceil(F.col("size") / BASKET_BLOCK).cast("int"))
    a = shared.select("ord_id", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), F.col("product").alias("product_a"))
    b = shared.select("ord_id", F.pmod(F.xxhash64("product"), "blocks").cast("int").alias("block"), F.col("product").alias("product_b"))
    pairs = a.join(b, ["ord_id", "block"]).where("product_a < product_b").groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("baskets_together"))
    baskets = items.groupBy("product").agg(F.count(F.lit(1)).alias("baskets"))
    for side in "ab":
        pairs = pairs.join(baskets.select(F.col("product").alias(f"product_{side}"), F.col("baskets").alias(f"baskets_{side}")), f"product_{side}")
    every = items.agg(F.count_distinct("ord_id").cast("double")).scalar()
    lift = F.col("baskets_together") * every / (F.col("baskets_a").cast("double") * F.col("baskets_b"))
    return pairs.select("product_a", "product_b", "baskets_together", "baskets_a", "baskets_b", lift.alias("lift"))


def price_volume_bridge(crm_sales_details: DataFrame) -> DataFrame:
    """Each product's change in sales from year to year, split into what volume and what price did.

    The latest year is compared with the same part of the year before.
    """
    filled = crm_sales_details.where("prd_key IS NOT NULL AND order_date IS NOT NULL AND qty IS NOT NULL AND unit_price IS NOT NULL")
    daily = filled.groupBy(rules.match_key("prd_key").alias("product"), F.to_date("order_date").alias("day")).agg(F.sum(M.line_sales()).alias("sales"), F.sum("qty").alias("qty"))
    daily = materialized(daily)
    first, last = (daily.agg(pick("day")).scalar() for pick in (F.min, F.max))
    year = F.year("day")
    month_and_day = lambda date: F.month(date) * 100 + F.dayofmonth(date)
    # A day counts for its own year and as the past of the next one.
    counts_next = (year < F.year(last) - 1) | (year == F.year(last) - 1) & (month_and_day("day") <= month_and_day(last))
    sides = F.array(F.struct(year.alias("order_year"), F.lit(True).alias("own")), F.struct((year + 1).alias("order_year"), F.lit(False).alias("own")))
    placed = daily.withColumn("counts_next", counts_next).withColumn("side", F.explode(sides)).where("side.own OR counts_next").where(F.col("side.order_year") > F.year(first))
    total = lambda column, own: F.coalesce(F.sum(F.when(F.col("side.own") == own, F.col(column))), F.lit(0))
    years = placed.groupBy("side.order_year", "product").agg(
        total("sales", True).cast(M.MONEY_SUM).alias("sales"), total("qty", True).cast("bigint").alias("qty"),
        total("sales", False).cast(M.MONEY_SUM).alias("prior_sales"), total("qty", False).cast("bigint").alias("prior_qty"),
    )
    change = F.col("sales") - F.col("prior_sales")
    # In whole cents, with halves rounded away from zero: (2 * |part| + whole) div (2 * whole).
    moved = (F.col("qty") - F.col("prior_qty")).cast("decimal(16,0)") * (F.col("prior_sales") * 100).cast("decimal(20,0)")
    years = years.withColumn("moved", moved).withColumn("cents", F.expr("(2 * abs(moved) + prior_qty) div (2 * prior_qty)"))
    by_volume = F.signum("moved").cast("int") * F.col("cents").cast("decimal(20,0)") * F.lit(Decimal("0.01"))
    volume = F.when((F.col("qty") > 0) & (F.col("prior_qty") > 0), by_volume).otherwise(change).cast(M.MONEY_SUM)
    years = years.withColumn("volume_effect", volume).drop("moved", "cents")
    return years.withColumn("price_effect", (change - F.col("volume_effect")).cast(M.MONEY_SUM))


def _month_number(date: Column | str) -> Column:
    return F.year(date) * 12 + F.month(date) - 1


def sales_forecast_by_category(crm_prd_info: DataFrame, crm_sales_details: DataFrame) -> DataFrame:
    """Monthly sales per category: a back-test over the last full year, and a forecast of the next half year.

    The season is that of all categories together: the average of the last two years before the
    forecast begins, the older one brought to the level of the newer. Each category gets its share
    of it, taken from the last year. Single categories are too small to have a season of their own
    that isn't mostly chance.
    """
    lines = crm_sales_details.where("order_date IS NOT NULL").groupBy(rules.match_key("prd_key").alias("_key"), _month_number("order_date").alias("month")).agg(
        F.sum(M.line_sales()).alias("sales"), F.max("order_date").alias("latest")
    )
    products = current_products(crm_prd_info).select("_key", F.col("prd_category").alias("category"))
    monthly = lines.join(products, "_key", "left").groupBy("category", "month").agg(F.coalesce(F.sum("sales"), F.lit(0)).cast(M.MONEY_SUM).alias("sales"), F.max("latest").alias("latest"))
    monthly = materialized(monthly)
    # The month before that of the day after the latest order is over.
    last = monthly.agg(_month_number(F.date_add(F.to_date(F.max("latest")), 1)) - 1).scalar()
    starts = F.explode(F.array(F.struct((last - BACK_TEST + 1).alias("start"), F.lit(BACK_TEST).alias("months")), F.struct((last + 1).alias("start"), F.lit(AHEAD).alias("months"))))

    age = F.floor((F.col("run.start") - 1 - F.col("month")) / 12)
    known = monthly.withColumn("run", starts).withColumn("age", age).where("age IN (0, 1)").select("run.start", "category", "age", (F.col("month") + 12 * (F.col("age") + 1)).alias("month"), F.col("sales").cast("double").alias("sales"))
    recent, older = (F.coalesce(F.sum(F.when(F.col("age") == n, F.col("sales"))), F.lit(0.0)) for n in (0, 1))
    season = known.groupBy("start", "month").agg(recent.alias("recent"), older.alias("older"))
    whole = Window.partitionBy("start")
    level = F.sum("recent").over(whole) / F.nullif(F.sum("older").over(whole), F.lit(0.0))
    season = season.select("start", "month", F.coalesce((F.col("recent") + F.col("older") * level) / 2, "recent").alias("season"))
    shares = known.groupBy("start", "category").agg(recent.alias("part"))
    shares = shares.select("start", "category", (F.col("part") / F.nullif(F.sum("part").over(whole), F.lit(0.0))).alias("share"))

    wanted = monthly.select("category").distinct().withColumn("run", starts)
    wanted = wanted.select("category", "run.start", F.explode(F.sequence(F.col("run.start"), F.col("run.start") + F.col("run.months") - 1)).alias("month"), (F.col("run.months") == AHEAD).alias("is_future"))
    parts = shares.select(F.col("start").alias("begun"), F.col("category").alias("shared"), "share")
    actual = monthly.select(F.col("category").alias("sold"), F.col("month").alias("sold_in"), "sales")
    found = wanted.join(season, ["start", "month"], "left")
    found = found.join(parts, F.expr("start = begun AND category <=> shared"), "left").join(actual, F.expr("month = sold_in AND category <=> sold"), "left")
    month = F.date_format(F.make_date(F.floor(F.col("month") / 12).cast("int"), (F.col("month") % 12 + 1).cast("int"), F.lit(1)), "yyyy-MM")
    return found.select(
        "category", month.alias("month"), "is_future",
        F.when(~F.col("is_future"), F.coalesce("sales", F.lit(0))).cast(M.MONEY_SUM).alias("actual_sales"),
        F.coalesce(F.col("season") * F.col("share"), F.lit(0.0)).alias("forecast_sales"),
    )
