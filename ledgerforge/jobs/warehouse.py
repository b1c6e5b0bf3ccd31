"""Jobs of the sales warehouse over the source extracts.

Warehouse jobs replay one run per extract date, in order, at that date's
midnight, each run over the source state as of its extract.  Every job
builds its own warehouse below the session's checkpoint folder, runs only the
tables it needs (plus their dependencies) and reads the published result.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerforge.operators import dimensions as dims
from ledgerforge.operators import facts as fct
from ledgerforge.operators import merge, quality, staging
from ledgerforge.plans.runlog import run_status
from ledgerforge.plans.warehouse import (
    ALL_TABLES,
    DEFAULT_CALENDAR,
    STAGING_TABLES,
    Warehouse,
    WarehouseSources,
    fact_changes,
    facts_as_of,
    quarantined_rows,
    run_log_table,
    staged_missing_references,
    staging_changes,
)
from ledgerforge.schemas import RUN_STATUSES, SOURCE_LENGTH_LIMITS, SOURCE_TABLES
from ledgerforge.session import work_root
from ledgerforge.sources.extracts import extract_dates, state_as_of
from ledgerforge.sources.tables import read_table

# Point-in-time parameters of the lookup jobs.
STATE_AS_OF = dt.date(2025, 7, 1)
VERSION_AS_OF = dt.datetime(2025, 7, 1, 0, 0, 0)
FACTS_AS_OF = dt.datetime(2025, 7, 1, 0, 0, 0)


def sources(spark: SparkSession, tables_dir: str) -> WarehouseSources:
    return WarehouseSources(
        customers=read_table(spark, tables_dir, "src_customers"),
        products=read_table(spark, tables_dir, "src_products"),
        orders=read_table(spark, tables_dir, "src_orders"),
        order_items=read_table(spark, tables_dir, "src_order_items"),
    )


def run_dates(src: WarehouseSources) -> list[dt.date]:
    return extract_dates(src.customers, src.products, src.orders, src.order_items)


def replay(spark: SparkSession, tables_dir: str, tables: Iterable[str] = ALL_TABLES, runs: int | None = None) -> Warehouse:
    """A fresh warehouse with one successful run per extract date (or the first ``runs``)."""
    src = sources(spark, tables_dir)
    warehouse = Warehouse(spark, work_root(spark, "warehouse"))
    for day in run_dates(src)[:runs]:
        warehouse.run(src, day, *DEFAULT_CALENDAR, tables=tables)
    return warehouse


def _states(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None) -> dict[str, DataFrame]:
    src = sources(spark, tables_dir)
    as_of = as_of or run_dates(src)[-1]
    return {
        "customers": state_as_of(src.customers, "customer_id", as_of).drop("last_extract"),
        "products": state_as_of(src.products, "product_id", as_of).drop("last_extract"),
        "orders": state_as_of(src.orders, "order_id", as_of).drop("last_extract"),
        "order_items": state_as_of(src.order_items, "order_item_id", as_of).drop("last_extract"),
    }


# Source state and source constraints -----------------------------------------

def source_state_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    customers = read_table(spark, tables_dir, "src_customers")
    return state_as_of(customers, "customer_id", STATE_AS_OF)


def check_unique_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    parts = []
    for table, meta in SOURCE_TABLES.items():
        df = read_table(spark, tables_dir, table)
        key = meta["key"]
        violations = quality.check_unique_key(df, ["extract_date", key])
        parts.append(
            violations.select(
                F.lit(table).alias("table_name"), "extract_date", F.col(key).cast("bigint").alias("key_value"),
                "n_rows", "n_distinct",
            )
        )
    return _union(parts)


def check_foreign_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = _states(spark, tables_dir)
    rules = [
        ("src_orders", s["orders"], "order_id", "customer_id", s["customers"], "customer_id"),
        ("src_order_items", s["order_items"], "order_item_id", "order_id", s["orders"], "order_id"),
        ("src_order_items", s["order_items"], "order_item_id", "product_id", s["products"], "product_id"),
    ]
    parts = [
        quality.check_foreign_key(child, parent, column, parent_column).select(
            F.lit(name).alias("child_table"), F.col(child_id).alias("child_id"), F.lit(column).alias("column_name"),
            F.col(column).alias("missing_value"),
        )
        for name, child, child_id, column, parent, parent_column in rules
    ]
    return _union(parts)


def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    parts = []
    for table, meta in SOURCE_TABLES.items():
        df = read_table(spark, tables_dir, table)
        counts = quality.check_not_null(df, [*meta["required"], "extract_date"])
        parts.append(counts.select(F.lit(table).alias("table_name"), "column_name", "n_null"))
    return _union(parts)


def check_domain(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = _states(spark, tables_dir)
    frames = {"src_customers": s["customers"], "src_products": s["products"], "src_orders": s["orders"]}
    parts = []
    for table, limits in SOURCE_LENGTH_LIMITS.items():
        key = SOURCE_TABLES[table]["key"]
        parts.append(
            quality.check_max_length(frames[table], key, limits).select(
                F.lit(table).alias("table_name"), "row_id", "column_name", "length"
            )
        )
    return _union(parts)


def late_arriving_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders first extracted later than the extract whose midnight first follows the order time."""
    orders = read_table(spark, tables_dir, "src_orders")
    dates = extract_dates(orders)
    per_order = orders.groupBy("order_id").agg(
        F.min_by("order_date", F.struct("extract_date", "order_date")).alias("order_date"),
        F.min("extract_date").alias("first_extract"),
        F.count(F.lit(1)).alias("n_rows"),
    )
    due = None
    for day in dates:
        cond = F.col("order_date") < dims_midnight(day)
        due = F.when(cond, F.lit(day)) if due is None else due.when(cond, F.lit(day))
    per_order = per_order.withColumn("due_extract", due if due is not None else F.lit(None).cast("date"))
    return per_order.where(F.col("first_extract") > F.col("due_extract")).select(
        "order_id", "order_date", "due_extract", "first_extract", "n_rows"
    )


def dims_midnight(day: dt.date) -> F.Column:
    return F.lit(f"{day.isoformat()} 00:00:00").cast("timestamp_ntz")


# Staging ----------------------------------------------------------------------

def stage_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = _states(spark, tables_dir)
    return staging.stage_customers(s["customers"], s["orders"])


def stage_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staging.stage_products(_states(spark, tables_dir)["products"])


def stage_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = _states(spark, tables_dir)
    return staging.stage_orders(s["orders"], s["customers"])


def stage_order_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staging.stage_order_items(_states(spark, tables_dir)["order_items"])


def earliest_order_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staging.earliest_order_date(_states(spark, tables_dir)["orders"])


def change_detection(spark: SparkSession, tables_dir: str) -> DataFrame:
    src = sources(spark, tables_dir)
    dates = run_dates(src)
    warehouse = replay(spark, tables_dir, ["stg_customers"], runs=len(dates) - 1)
    s = _states(spark, tables_dir, dates[-1])
    incoming = staging.stage_customers(s["customers"], s["orders"])
    return merge.change_detection(warehouse.published("stg_customers"), incoming, merge.STAGING_CUSTOMERS)


def upsert_staging_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return replay(spark, tables_dir, ["stg_customers"]).published("stg_customers")


def upsert_staging_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return replay(spark, tables_dir, ["stg_products"]).published("stg_products")


def upsert_staging_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return replay(spark, tables_dir, ["stg_orders"]).published("stg_orders")


def upsert_staging_order_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return replay(spark, tables_dir, ["stg_order_items"]).published("stg_order_items")


def staging_change_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys inserted, updated and kept per run and staging table across the replayed runs."""
    warehouse = replay(spark, tables_dir, ["stg_customers", "stg_products", "stg_orders", "stg_order_items"])
    return staging_changes(warehouse)


def staging_validation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    warehouse = replay(spark, tables_dir, ["stg_customers", "stg_products", "stg_orders", "stg_order_items"])
    parts = []
    for table in ["customers", "products", "orders", "order_items"]:
        staged = warehouse.published(f"stg_{table}")
        parts.append(
            staged.where(~F.col("is_valid"))
            .groupBy("validation_message")
            .agg(F.count(F.lit(1)).alias("n_rows"))
            .select(F.lit(table).alias("table_name"), "validation_message", "n_rows")
        )
    return _union(parts)


def staging_reference_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged orders and items of each run whose customer, order or product isn't staged."""
    return staged_missing_references(replay(spark, tables_dir, STAGING_TABLES))


def warehouse_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders and items that each run set aside, with the reference they miss."""
    return quarantined_rows(replay(spark, tables_dir, ["stg_orders", "stg_order_items"]))


# Dimensions -------------------------------------------------------------------

def dim_customer_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    return replay(spark, tables_dir, ["dim_customer"]).published("dim_customer").select(*dims.CUSTOMER.columns)


def dim_product_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    return replay(spark, tables_dir, ["dim_product"]).published("dim_product").select(*dims.PRODUCT.columns)


def customer_version_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    dim = replay(spark, tables_dir, ["dim_customer"]).published("dim_customer")
    at = F.lit(VERSION_AS_OF.isoformat(sep=" ")).cast("timestamp_ntz")
    return dims.version_as_of(dim, at).select(
        "customer_id", "first_name", "last_name", "email", "effective_from", "effective_to"
    )


def _dimension_checks(warehouse: Warehouse):
    return [
        ("customer", warehouse.published("dim_customer"), dims.CUSTOMER),
        ("product", warehouse.published("dim_product"), dims.PRODUCT),
    ]


def check_single_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    warehouse = replay(spark, tables_dir, ["dim_customer", "dim_product"])
    parts = [
        quality.check_single_current(dim, spec.key).select(
            F.lit(name).alias("dimension"), F.col(spec.key).alias("business_id"), "n_current"
        )
        for name, dim, spec in _dimension_checks(warehouse)
    ]
    return _union(parts)


def check_version_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    warehouse = replay(spark, tables_dir, ["dim_customer", "dim_product"])
    parts = [
        quality.check_version_overlap(dim, spec.key, spec.surrogate).select(
            F.lit(name).alias("dimension"), F.col(spec.key).alias("business_id"), "from_a", "from_b"
        )
        for name, dim, spec in _dimension_checks(warehouse)
    ]
    return _union(parts)


# Facts and reports ----------------------------------------------------------------

FACT_OUTPUT = [
    "order_item_id", "order_id", "customer_id", "customer_version_from", "product_id", "product_version_from",
    "date_key", "quantity", "unit_price", "sales_amount",
]


def _fact_inputs(warehouse: Warehouse) -> list[DataFrame]:
    return [warehouse.published(t) for t in ["stg_order_items", "stg_orders", "dim_customer", "dim_product", "dim_date"]]


def fact_sales_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    warehouse = replay(spark, tables_dir, ["stg_order_items", "stg_orders", "dim_customer", "dim_product", "dim_date"])
    return fct.fact_sales_build(*_fact_inputs(warehouse)).select(*FACT_OUTPUT)


def unmatched_sales_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    warehouse = replay(spark, tables_dir, ["stg_order_items", "stg_orders", "dim_customer", "dim_product", "dim_date"])
    return fct.unmatched_sales_items(*_fact_inputs(warehouse))


def _final_facts(warehouse: Warehouse) -> DataFrame:
    return fct.facts_with_business_keys(
        warehouse.published("fact_sales"), warehouse.published("dim_customer"), warehouse.published("dim_product")
    )


def fact_sales_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _final_facts(replay(spark, tables_dir)).select("sales_key", *FACT_OUTPUT)


def fact_sales_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The facts as the run of ``FACTS_AS_OF`` published them, whatever later runs changed."""
    return facts_as_of(replay(spark, tables_dir), FACTS_AS_OF)


def fact_change_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each run inserted or changed in the facts, so that copies elsewhere can follow."""
    return fact_changes(replay(spark, tables_dir))


def sales_control_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether all order items of the last extract's state were sold, and why the others weren't."""
    warehouse = replay(spark, tables_dir)
    return fct.sales_control_totals(
        _states(spark, tables_dir)["order_items"],
        *[warehouse.published(table) for table in ("quarantine", "stg_order_items", "stg_orders")],
        fct.unmatched_sales_items(*_fact_inputs(warehouse)),
        warehouse.published("fact_sales"),
    )


def monthly_sales_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    warehouse = replay(spark, tables_dir)
    facts = warehouse.published("fact_sales")
    products = warehouse.published("dim_product").select("product_key", "category")
    return (
        facts.join(products, "product_key", "left")
        .groupBy(
            (F.col("date_key") / 10000).cast("int").alias("year"),
            ((F.col("date_key") / 100).cast("int") % 100).alias("month"),
            "category",
        )
        .agg(
            F.count(F.lit(1)).alias("n_items"),
            F.sum("quantity").cast("bigint").alias("quantity"),
            F.sum("sales_amount").cast("decimal(38,2)").alias("sales"),
        )
    )


def customer_lifetime_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    facts = _final_facts(replay(spark, tables_dir))
    return facts.groupBy("customer_id").agg(
        F.count_distinct("order_id").alias("n_orders"),
        F.count(F.lit(1)).alias("n_items"),
        F.sum("sales_amount").cast("decimal(38,2)").alias("total_sales"),
        F.to_date(F.min("date_key").cast("string"), "yyyyMMdd").alias("first_day"),
        F.count_distinct("customer_key").alias("n_versions"),
    )


def sales_by_order_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    warehouse = replay(spark, tables_dir)
    orders = warehouse.published("stg_orders").select("order_id", "std_order_status")
    return (
        warehouse.published("fact_sales")
        .join(orders, "order_id", "left")
        .groupBy("std_order_status")
        .agg(
            F.count_distinct("order_id").alias("n_orders"),
            F.count(F.lit(1)).alias("n_items"),
            F.sum("sales_amount").cast("decimal(38,2)").alias("sales"),
        )
    )


# Runs and the run log -------------------------------------------------------------

def warehouse_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    warehouse = replay(spark, tables_dir)
    return run_log_table(spark, warehouse)


def _failure_scenario(spark: SparkSession, tables_dir: str, attempts: int) -> Warehouse:
    """Run 1 at the first extract; run 2 at the second with reversed calendar bounds (fails);
    optionally run 3 repeats run 2 with correct bounds."""
    src = sources(spark, tables_dir)
    dates = run_dates(src)
    warehouse = Warehouse(spark, work_root(spark, "warehouse"))
    warehouse.run(src, dates[0], *DEFAULT_CALENDAR)
    warehouse.run(src, dates[1], DEFAULT_CALENDAR[1], DEFAULT_CALENDAR[0], raise_on_failure=False)
    if attempts >= 3:
        warehouse.run(src, dates[1], *DEFAULT_CALENDAR)
    return warehouse


def warehouse_run_failure(spark: SparkSession, tables_dir: str) -> DataFrame:
    warehouse = _failure_scenario(spark, tables_dir, attempts=2)
    return run_log_table(spark, warehouse).select(
        "run_id", "run_ts", "status", "error_message", "n_stg_customers", "n_dim_customer", "n_dim_product",
        "n_fact_sales",
    )


def etl_run_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    warehouse = _failure_scenario(spark, tables_dir, attempts=3)
    return run_status(warehouse.run_log()).select(
        "run_id", "run_ts", "status", "started_at", "ended_at", "error_message"
    )


def check_value_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales amounts too large for the facts, and run log events with an unknown status."""
    items = stage_order_items(spark, tables_dir).where("is_valid").withColumn(
        "sales_amount", F.col("quantity") * F.col("unit_price")
    )
    events = _failure_scenario(spark, tables_dir, attempts=3).run_log()
    amounts = quality.check_decimal_range(items, "order_item_id", "sales_amount", "decimal(12,2)")
    statuses = quality.check_allowed_values(events, "run_id", "status", RUN_STATUSES)
    return amounts.select(F.lit("fact_sales").alias("table_name"), "*").unionByName(
        statuses.select(F.lit("etl_run").alias("table_name"), "*")
    )


def _union(parts: list[DataFrame]) -> DataFrame:
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result
