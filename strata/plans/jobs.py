"""Ready-to-run jobs: each takes a Spark session and the folder of raw tables.

A job reads the five raw tables (`<data_dir>/<name>.parquet`), builds what it
needs lazily and returns a DataFrame. Reports use the saved report filters
and the reporting date `DEFAULT_AS_OF`.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import approx, customers, deliveries, gold, lineage, products, profiling, quality, silver
from strata.operators.calendar import date_dimension, date_hierarchy
from strata.operators.grouping import measures_by
from strata.operators.prior_year import prior_year_comparison
from strata.functions import measures as M
from strata.functions import rules
from strata.plans import by_delivery, pages, pipeline, reports
from strata.plans.context import DEFAULT_AS_OF, SAVED_CONTEXT, ReportContext
from strata.plans.warehouse import Warehouse, now, warehouse_for
from strata.sources import bronze_load, csv_exports
from strata.sources.raw import read_raw_tables
from strata.sources.schemas import RAW_TABLE_NAMES


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def wide_sales(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The Gold wide table (one row per fact line with its attributes), built lazily from the raw tables."""
    return gold.sales_analytics(read_raw_tables(spark, data_dir), as_of)


# Silver and Gold builds.
def silver_dim_customer_job(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_raw_tables(spark, data_dir)
    return silver.or_empty(silver.build_dim_customer, raw, now())


def silver_dim_product_job(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_raw_tables(spark, data_dir)
    return silver.or_empty(silver.build_dim_product, raw, now())


def silver_fact_orders_job(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_raw_tables(spark, data_dir)
    customers = silver.or_empty(silver.build_dim_customer, raw)
    products = silver.or_empty(silver.build_dim_product, raw)
    return silver.silver_fact_orders(raw.crm_sales_details, customers, products, now())


def gold_dim_customer_info_job(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_raw_tables(spark, data_dir)
    return gold.gold_dim_customer_info(silver.or_empty(silver.build_dim_customer, raw), DEFAULT_AS_OF)


def gold_dim_product_info_job(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_raw_tables(spark, data_dir)
    return gold.gold_dim_product_info(silver.or_empty(silver.build_dim_product, raw))


def gold_sales_analytics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return wide_sales(spark, data_dir)


def primary_key_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return silver.primary_key_check(read_raw_tables(spark, data_dir))


# Report visuals under the saved filters.
def _report(fn, ctx: ReportContext = SAVED_CONTEXT):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return fn(wide_sales(spark, data_dir), ctx)

    job.__name__ = f"{fn.__name__}_job"
    job.__doc__ = fn.__doc__
    return job


card_total_sales_job = _report(reports.card_total_sales)
card_profit_margin_job = _report(reports.card_profit_margin)


def order_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order dates of the raw lines: the days the report calendar spans."""
    return read_raw_tables(spark, data_dir).crm_sales_details.select(F.to_date("order_date").alias("order_date"))


def card_yoy_growth_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Executive card: sales of the selected year against the same days a year earlier."""
    return reports.card_yoy_growth(wide_sales(spark, data_dir), SAVED_CONTEXT, order_dates(spark, data_dir))


sales_by_province_job = _report(reports.sales_by_province)
monthly_sales_and_margin_job = _report(reports.monthly_sales_and_margin)
order_channel_breakdown_job = _report(reports.order_channel_breakdown)
monthly_price_vs_customer_spend_job = _report(reports.monthly_price_vs_customer_spend)
monthly_customer_value_vs_count_job = _report(reports.monthly_customer_value_vs_count)
age_gender_matrix_job = _report(reports.age_gender_matrix)
segment_sales_by_month_job = _report(reports.segment_sales_by_month)
product_performance_matrix_job = _report(reports.product_performance_matrix)
product_catalogue_job = _report(reports.product_catalogue)
orders_by_category_job = _report(reports.orders_by_category)
price_tier_ribbon_job = _report(reports.price_tier_ribbon)
top_customers_job = _report(reports.top_customers)
cross_filter_selection_job = _report(
    reports.order_channel_breakdown, SAVED_CONTEXT.with_selection(month="Dec", customer_segment="Loyal")
)


def sliced_kpi_cards_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three executive cards with the province slicer on Ontario and Quebec."""
    sales = wide_sales(spark, data_dir)
    ctx = SAVED_CONTEXT.with_slicers(province=("ON", "QC"))
    sm = measures_by(sales.where(ctx.predicate()), [], ["total_sales", "profit_margin"], drop_all_null=False)
    yoy = reports.card_yoy_growth(sales, ctx, order_dates(spark, data_dir)).select("prior_year_sales", "yoy_growth")
    return _one_row_pair(sm, yoy)


def _one_row_pair(a: DataFrame, b: DataFrame) -> DataFrame:
    """Side by side columns of two one-row frames, merged by a global aggregate (no join)."""
    cols = ["total_sales", "profit_margin", "prior_year_sales", "yoy_growth"]

    def padded(df: DataFrame) -> DataFrame:
        return df.select(*[F.col(c) if c in df.columns else F.lit(None).alias(c) for c in cols])

    both = padded(a).unionByName(padded(b), allowMissingColumns=False)
    return both.agg(*[F.max(c).alias(c) for c in cols])


# Measures and calendars without report filters.
def kpi_measures_by_group_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return measures_by(wide_sales(spark, data_dir), ["province", "customer_segment", "price_tier"], list(M.ALL_MEASURES), totals=True)


def kpi_by_year_job(spark: SparkSession, data_dir: str) -> DataFrame:
    sales = wide_sales(spark, data_dir).withColumn("order_year", F.year("order_date"))
    return measures_by(
        sales,
        ["order_year"],
        ["total_sales", "gross_profit", "total_orders", "unique_customers", "profit_margin", "avg_order_value"],
    )


def date_dimension_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return date_dimension(wide_sales(spark, data_dir))


def date_hierarchy_job(spark: SparkSession, data_dir: str) -> DataFrame:
    sales = wide_sales(spark, data_dir)
    orders = date_hierarchy(sales, "order_date").select(F.lit("order_date").alias("source"), "*")
    births = date_hierarchy(sales, "birthdate").select(F.lit("birthdate").alias("source"), "*")
    return orders.unionByName(births)


def sales_by_calendar_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total sales at five calendar levels, rolled up from one daily pre-aggregate."""
    sales = wide_sales(spark, data_dir)
    daily = (
        sales.where(F.col("order_date").isNotNull())
        .groupBy("order_date")
        .agg(F.sum(M.line_sales()).alias("sales"))
    )
    d = F.col("order_date")
    levels = {
        "Year": F.date_format(d, "yyyy"),
        "Quarter": rules.quarter_label(d),
        "Month": rules.month_short(d),
        "YearMonth": rules.year_month(d),
        "Day": F.date_format(d, "yyyy-MM-dd"),
    }
    parts = [
        daily.groupBy(F.lit(level).alias("level"), label.alias("period")).agg(F.sum("sales").cast(M.MONEY_SUM).alias("total_sales"))
        for level, label in levels.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col("total_sales").isNotNull())


def sales_by_birth_period_job(spark: SparkSession, data_dir: str) -> DataFrame:
    sales = wide_sales(spark, data_dir).select(
        F.year("birthdate").alias("birth_year"),
        F.when(F.col("birthdate").isNotNull(), rules.quarter_long("birthdate")).alias("birth_quarter"),
        "qty",
        "unit_price",
    )
    return measures_by(sales, ["birth_year", "birth_quarter"], ["total_sales"], extra_bases=["total_qty"])


def _prior_year(spark, data_dir, period, period_name, keys, out_cols):
    sales = wide_sales(spark, data_dir)
    all_rows = ReportContext()
    return prior_year_comparison(
        sales,
        period,
        keys,
        all_rows.calendar_predicate(),
        all_rows.fact_predicate(),
        period_name=period_name,
        calendar_dates=order_dates(spark, data_dir),
    ).select(*out_cols)


def sales_prior_year_by_month_province_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _prior_year(
        spark, data_dir, rules.year_month, "year_month", ["province"],
        ["year_month", "province", "total_sales", "prior_year_sales", "yoy_growth"],
    )


def yoy_growth_by_month_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _prior_year(
        spark, data_dir, rules.year_month, "year_month", [],
        ["year_month", "total_sales", "prior_year_sales", "yoy_growth"],
    )


def yoy_growth_by_year_category_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _prior_year(
        spark, data_dir, F.year, "year", ["category"],
        ["year", "category", "total_sales", "prior_year_sales", "yoy_growth"],
    )


def slicer_values_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values each slicer offers under the saved filters; years come from the calendar."""
    sales = wide_sales(spark, data_dir)
    ctx = SAVED_CONTEXT
    f = sales.where(ctx.predicate())
    parts = [
        f.select(F.lit(name).alias("slicer"), F.col(name).cast("string").alias("value")).distinct()
        for name in ("province", "customer_segment", "price_tier")
    ]
    years = (
        date_dimension(sales)
        .select("year")
        .distinct()
        .where(~F.col("year").isin(*ctx.excluded_years))
        .select(F.lit("year").alias("slicer"), F.col("year").cast("string").alias("value"))
    )
    out = years
    for p in parts:
        out = out.unionByName(p)
    return out


# Checks.
def topline_kpis_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.topline_kpis(wide_sales(spark, data_dir))


def kpi_sanity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.kpi_sanity(quality.topline_kpis(wide_sales(spark, data_dir)))


def bronze_row_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.bronze_row_counts(read_raw_tables(spark, data_dir))


def layer_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_raw_tables(spark, data_dir)
    dim_customer = silver.or_empty(silver.build_dim_customer, raw)
    sales = gold.sales_analytics(raw, DEFAULT_AS_OF)
    parts = [
        ("bronze_customers", raw.crm_cust_info),
        ("silver_customers", dim_customer),
        ("gold_sales", sales),
    ]
    out = None
    for name, df in parts:
        row = df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(F.lit(name).alias("check_name"), "row_count")
        out = row if out is None else out.unionByName(row)
    return out


def dq_duplicate_customer_ids_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.dq_duplicate_customer_ids(read_raw_tables(spark, data_dir).crm_cust_info)


def dq_null_customer_ids_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.dq_null_customer_ids(read_raw_tables(spark, data_dir).crm_cust_info)


def dq_product_date_ranges_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.dq_product_date_ranges(read_raw_tables(spark, data_dir).crm_prd_info)


def dq_order_date_sequence_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.dq_order_date_sequence(read_raw_tables(spark, data_dir).crm_sales_details)


def dq_sales_values_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.dq_sales_values(read_raw_tables(spark, data_dir).crm_sales_details)


def _silver(raw):
    dim_customer = silver.or_empty(silver.build_dim_customer, raw)
    dim_product = silver.or_empty(silver.build_dim_product, raw)
    fact = silver.silver_fact_orders(raw.crm_sales_details, dim_customer, dim_product)
    return dim_customer, dim_product, fact


def dq_orphan_keys_job(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_raw_tables(spark, data_dir)
    _, dim_product, fact = _silver(raw)
    return quality.dq_orphan_keys(fact, dim_product)


def dq_width_violations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.dq_width_violations(read_raw_tables(spark, data_dir))


def _reconciliation(raw):
    dim_customer, dim_product, fact = _silver(raw)
    sales = gold.gold_sales_analytics(fact, gold.gold_dim_customer_info(dim_customer, DEFAULT_AS_OF), gold.gold_dim_product_info(dim_product))
    return quality.dq_layer_reconciliation(raw, dim_customer, dim_product, fact, sales)


def dq_layer_reconciliation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _reconciliation(read_raw_tables(spark, data_dir))


def data_quality_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All checks in one run; the counts are appended to the data-quality history with the run time."""
    raw = read_raw_tables(spark, data_dir)
    _, dim_product, fact = _silver(raw)
    report = quality.data_quality_report(raw, fact, dim_product, silver.primary_key_check(raw), _reconciliation(raw))
    run_id = quality.append_history(spark, report, warehouse_for(spark, data_dir).path("ops", "dq_history"))
    return quality.read_history(spark, warehouse_for(spark, data_dir).path("ops", "dq_history"), run_id)


# CSV exports into Bronze.
def _export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(os.path.join(data_dir, "export_lines.parquet")).select("file_name", "line_no", "line")


def bronze_csv_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return bronze_load.bronze_csv_load(spark, _export_lines(spark, data_dir), warehouse_for(spark, data_dir))


def csv_rejects_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return bronze_load.quarantine_rejects(spark, _export_lines(spark, data_dir), warehouse_for(spark, data_dir))


def _ingest(layout_name: str):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return bronze_load.append_layout(spark, _export_lines(spark, data_dir), layout_name, warehouse_for(spark, data_dir))

    job.__name__ = f"csv_ingest_{layout_name}_job"
    job.__doc__ = f"Typed rows of the {layout_name} exports, appended once per file to its raw table."
    return job


csv_ingest_customers_job = _ingest("crm_cust_info")
csv_ingest_products_job = _ingest("crm_prd_info")
csv_ingest_sales_job = _ingest("crm_sales_details")
csv_ingest_birthdates_job = _ingest("erp_cust_info")
csv_ingest_locations_job = _ingest("erp_locations")


# Warehouse refresh steps.
def silver_publish_job(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_raw_tables(spark, data_dir)
    return pipeline.silver_publish(spark, raw, warehouse_for(spark, data_dir), now())


def publish_gold_views_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish Silver from the raw tables as they are now, then the Gold views over it."""
    wh = warehouse_for(spark, data_dir)
    pipeline.silver_publish(spark, read_raw_tables(spark, data_dir), wh, now())
    return pipeline.publish_gold_views(spark, wh, DEFAULT_AS_OF)


def export_to_gold_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reporting table built from the delivered CSV files alone; no rows if a key check stops the refresh."""
    try:
        return pipeline.refresh_from_exports(spark, _table(spark, data_dir, "delivery_lines"), warehouse_for(spark, data_dir), DEFAULT_AS_OF)
    except pipeline.StepFailed as failed:
        if not isinstance(failed.__cause__, silver.BuildFailed):
            raise
        return wide_sales(spark, data_dir).limit(0)


def sales_snapshot_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return pipeline.sales_snapshot(spark, wide_sales(spark, data_dir), warehouse_for(spark, data_dir))


def _raw_locations(data_dir: str) -> dict[str, str]:
    return {name: os.path.join(data_dir, f"{name}.parquet") for name in RAW_TABLE_NAMES}


def medallion_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    counts, _ = pipeline.medallion_refresh(
        spark, read_raw_tables(spark, data_dir), warehouse_for(spark, data_dir), DEFAULT_AS_OF, now(), _raw_locations(data_dir)
    )
    return counts


def etl_run_log_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run-log rows of one fresh refresh, read back from the run-log table.

    A refresh that stops at a failed step still returns its rows: the steps
    that succeeded and the failed one, with its error message.
    """
    wh = warehouse_for(spark, data_dir)
    log = pipeline.RunLog(wh)
    try:
        pipeline.medallion_refresh(spark, read_raw_tables(spark, data_dir), wh, DEFAULT_AS_OF, now(), _raw_locations(data_dir), log)
    except pipeline.StepFailed:
        pass
    return pipeline.read_run_log(spark, wh).where(F.col("run_id") == log.run_id)


# Approximate counts.
def approx_orders_by_province_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_orders_by_province(wide_sales(spark, data_dir))


def approx_unique_customers_by_month_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_unique_customers_by_month(wide_sales(spark, data_dir))


# Report pages over the stored snapshot.
def _snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """A new snapshot of the raw tables as they are now."""
    return pipeline.sales_snapshot(spark, wide_sales(spark, data_dir), warehouse_for(spark, data_dir))


def executive_overview_page_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return pages.page(_snapshot(spark, data_dir), SAVED_CONTEXT, pages.EXECUTIVE_OVERVIEW)


def customer_analysis_page_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return pages.page(_snapshot(spark, data_dir), SAVED_CONTEXT, pages.CUSTOMER_ANALYSIS)


def product_analysis_page_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return pages.page(_snapshot(spark, data_dir), SAVED_CONTEXT, pages.PRODUCT_ANALYSIS)


def report_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the snapshot, then all fifteen visuals and the slicer lists under the saved filters."""
    snap = _snapshot(spark, data_dir)
    visuals = pages.page(snap, SAVED_CONTEXT, pages.ALL_VISUALS)
    years = date_dimension(snap).select("year").distinct()
    slicers = pages.as_rows("slicers", pages.slicer_lists(snap, years, SAVED_CONTEXT))
    return visuals.unionByName(slicers)


def sales_by_order_status_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.sales_by_order_status(read_raw_tables(spark, data_dir).crm_sales_details)


# Customers.
def customer_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.customer_history(read_raw_tables(spark, data_dir).crm_cust_info)


def customer_concentration_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.customer_concentration(wide_sales(spark, data_dir))


def customer_cohort_retention_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.cohort_retention(wide_sales(spark, data_dir))


def customer_reorder_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores for the 90 days after the reporting date, and for the 90 days before it as a back-test."""
    return customers.reorder_scores(wide_sales(spark, data_dir), DEFAULT_AS_OF - dt.timedelta(customers.REORDER_DAYS), DEFAULT_AS_OF)


def orphan_sales_recovery_job(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_raw_tables(spark, data_dir)
    return customers.orphan_sales_recovery(raw.crm_cust_info, raw.crm_sales_details)


# Products.
def profit_at_historic_cost_job(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_raw_tables(spark, data_dir)
    return products.profit_at_historic_cost(raw.crm_prd_info, raw.crm_sales_details)


def products_bought_together_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.products_bought_together(read_raw_tables(spark, data_dir).crm_sales_details)


def sales_price_volume_bridge_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.price_volume_bridge(read_raw_tables(spark, data_dir).crm_sales_details)


def sales_forecast_by_category_job(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_raw_tables(spark, data_dir)
    return products.sales_forecast_by_category(raw.crm_prd_info, raw.crm_sales_details)


# Sources and runs over time.
def sales_restatements_job(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = csv_exports.ingest_layout(_table(spark, data_dir, "delivery_lines"), "crm_sales_details")
    return deliveries.sales_restatements(lines, _table(spark, data_dir, "export_files"))


def sales_lineage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The delivered lines behind each row of the reporting table, traced through a full Bronze load."""
    wh = warehouse_for(spark, data_dir)
    bronze_load.bronze_csv_load(spark, _table(spark, data_dir, "delivery_lines"), wh)
    return lineage.sales_lineage(bronze_load.read_bronze_tables(spark, wh, with_lines=True))


def warehouse_by_delivery_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The warehouse's figures after each delivered file. It has a warehouse of its own, and a new run goes on where the last one stopped."""
    wh = Warehouse(warehouse_for(spark, data_dir).path("by_delivery"))
    return by_delivery.refresh_by_delivery(spark, _table(spark, data_dir, "delivery_lines"), _table(spark, data_dir, "export_files"), wh)


def label_conformance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.label_conformance(read_raw_tables(spark, data_dir))


def raw_column_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.raw_column_profile(read_raw_tables(spark, data_dir))


def dq_history_trend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.dq_history_trend(_table(spark, data_dir, "dq_history"))


def silver_run_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.silver_run_history(_table(spark, data_dir, "run_log"))
