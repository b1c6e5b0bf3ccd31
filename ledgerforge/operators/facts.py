"""Sales facts: point-in-time dimension keys, upserts and explanations of gaps.

An item of a valid order takes the customer and product versions in effect
at the order time and the calendar day of the order.  The version joins are
equi-joins on the business id with a range condition, so they plan as
sort-merge or broadcast hash joins, never as nested loops.  The calendar is
bounded by its date range and is broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerforge.operators.dimensions import in_effect
from ledgerforge.operators.merge import UpsertSpec, upsert_changes

FACT_COLUMNS = [
    "sales_key", "order_item_id", "order_id", "customer_key", "product_key", "date_key", "quantity",
    "unit_price", "sales_amount",
]
FACT_SCHEMA = T.StructType(
    [
        T.StructField("sales_key", T.LongType()),
        T.StructField("order_item_id", T.LongType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("customer_key", T.LongType()),
        T.StructField("product_key", T.LongType()),
        T.StructField("date_key", T.IntegerType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("unit_price", T.DecimalType(10, 2)),
        T.StructField("sales_amount", T.DecimalType(12, 2)),
    ]
)
FACT_UPSERT = UpsertSpec(
    "order_item_id",
    ["order_id", "customer_key", "product_key", "date_key", "quantity", "unit_price", "sales_amount"],
    stamp=None,
    keep_from_target=["sales_key"],
)


def valid_order_items(staged_items: DataFrame, staged_orders: DataFrame) -> DataFrame:
    """Valid staged items of valid staged orders, with the order's customer and time."""
    orders = staged_orders.where("is_valid").select("order_id", "customer_id", "order_date")
    items = staged_items.where("is_valid").select("order_item_id", "order_id", "product_id", "quantity", "unit_price")
    return items.join(orders, "order_id", "inner")


def resolve_versions(
    items: DataFrame, dim_customer: DataFrame, dim_product: DataFrame, dim_date: DataFrame
) -> DataFrame:
    """Left-join the versions in effect at order_date and the calendar day; NULL where none."""
    cust = dim_customer.select(
        F.col("customer_key"), F.col("customer_id").alias("_c_id"),
        F.col("effective_from").alias("customer_version_from"), F.col("effective_to").alias("_c_to"),
    )
    prod = dim_product.select(
        F.col("product_key"), F.col("product_id").alias("_p_id"),
        F.col("effective_from").alias("product_version_from"), F.col("effective_to").alias("_p_to"),
    )
    days = F.broadcast(dim_date.select(F.col("full_date").alias("_day"), "date_key"))
    order_date = F.col("order_date")
    with_customer = items.join(
        cust,
        (F.col("customer_id") == F.col("_c_id")) & in_effect(F.col("customer_version_from"), F.col("_c_to"), order_date),
        "left",
    )
    with_product = with_customer.join(
        prod,
        (F.col("product_id") == F.col("_p_id")) & in_effect(F.col("product_version_from"), F.col("_p_to"), order_date),
        "left",
    )
    with_day = with_product.join(days, F.to_date(order_date) == F.col("_day"), "left")
    return with_day.drop("_c_id", "_c_to", "_p_id", "_p_to", "_day")


def fact_sales_build(
    staged_items: DataFrame, staged_orders: DataFrame, dim_customer: DataFrame, dim_product: DataFrame,
    dim_date: DataFrame,
) -> DataFrame:
    """Fact rows with surrogate keys and version starts; items without a match are left out.

    sales_amount = quantity x unit_price as decimal(12,2); under ANSI casts a
    value that does not fit fails the job rather than being truncated.
    """
    return facts_of_items(valid_order_items(staged_items, staged_orders), dim_customer, dim_product, dim_date)


def facts_of_items(items: DataFrame, dim_customer: DataFrame, dim_product: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Fact rows of valid items of valid orders; see :func:`fact_sales_build`."""
    resolved = resolve_versions(items, dim_customer, dim_product, dim_date)
    matched = resolved.where(
        F.col("customer_key").isNotNull() & F.col("product_key").isNotNull() & F.col("date_key").isNotNull()
    )
    return matched.select(
        "order_item_id", "order_id", "customer_key", "customer_id", "customer_version_from", "product_key",
        "product_id", "product_version_from", "date_key", "quantity", "unit_price",
        (F.col("quantity") * F.col("unit_price")).cast("decimal(12,2)").alias("sales_amount"),
    )


def unmatched_sales_items(
    staged_items: DataFrame, staged_orders: DataFrame, dim_customer: DataFrame, dim_product: DataFrame,
    dim_date: DataFrame,
) -> DataFrame:
    """Valid items of valid orders that get no fact row, with the first reason that applies."""
    resolved = resolve_versions(valid_order_items(staged_items, staged_orders), dim_customer, dim_product, dim_date)
    reason = (
        F.when(F.col("customer_key").isNull(), F.lit("NO_CUSTOMER_VERSION"))
        .when(F.col("product_key").isNull(), F.lit("NO_PRODUCT_VERSION"))
        .when(F.col("date_key").isNull(), F.lit("NO_CALENDAR_DAY"))
    )
    return resolved.select("order_item_id", "order_id", "order_date", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def sales_control_totals(
    items: DataFrame, quarantine: DataFrame, staged_items: DataFrame, staged_orders: DataFrame, unmatched: DataFrame,
    facts: DataFrame,
) -> DataFrame:
    """Source items and their facts balanced: counts and amounts per outcome of an item and whether it has a fact.

    ``items`` is the source state; each item is sold or left out for the first
    reason that applies.  One that is left out may keep a fact of an earlier run.
    """
    aside = quarantine.where("table_name = 'src_order_items'").select(
        F.col("row_id").alias("order_item_id"), F.lit(True).alias("_aside")
    ).distinct()
    found = (
        items.select("order_item_id", "order_id", (F.col("quantity") * F.col("unit_price")).alias("_amount"))
        .join(staged_orders.select("order_id", F.col("is_valid").alias("_order_valid")), "order_id", "left")
        .join(staged_items.select("order_item_id", F.col("is_valid").alias("_item_valid")), "order_item_id", "left")
        .join(aside, "order_item_id", "left")
        .join(unmatched.select("order_item_id", F.col("reason").alias("_reason")), "order_item_id", "left")
        .join(facts.select("order_item_id", "sales_amount", F.lit(True).alias("_fact")), "order_item_id", "left")
    )
    outcome = (
        F.when(F.col("_aside"), "ITEM_SET_ASIDE")
        .when(~F.col("_item_valid"), "INVALID_ITEM")
        .when(F.col("_order_valid").isNull(), "ORDER_SET_ASIDE")
        .when(~F.col("_order_valid"), "INVALID_ORDER")
        .otherwise(F.coalesce("_reason", F.lit("SOLD")))
    )

    def total(column: str) -> Column:
        return F.coalesce(F.sum(column), F.lit(0)).cast("decimal(38,2)")

    return found.groupBy(outcome.alias("outcome"), F.col("_fact").isNotNull().alias("has_fact")).agg(
        F.count("*").alias("n_items"), total("_amount").alias("source_amount"), total("sales_amount").alias("fact_amount")
    )


def affected_items(
    staged_items: DataFrame, staged_orders: DataFrame, run_id: int, new_customers: DataFrame, new_products: DataFrame,
    new_days: DataFrame,
) -> DataFrame:
    """Those of :func:`valid_order_items` whose facts a run may change.

    These are changed items, items of changed orders, and items ordered since a
    new customer or product version took effect or on a new calendar day.  All
    other items find the same versions and days as before.  The staged rows have
    the run that wrote them in ``_run``.  Orders are marked before the join with
    their items, so that items are joined with orders only once.
    """
    def since(versions: DataFrame, key: str) -> DataFrame:
        return versions.groupBy(key).agg(F.min("effective_from").alias("_since"))

    changed = F.col("_run") == run_id
    new_version = F.coalesce(F.col("order_date") >= F.col("_since"), F.lit(False))
    days = F.broadcast(new_days.select(F.col("full_date").alias("_day")))
    orders = (
        staged_orders.where("is_valid")
        .join(since(new_customers, "customer_id"), "customer_id", "left")
        .join(days, F.to_date("order_date") == F.col("_day"), "left")
        .select("order_id", "customer_id", "order_date", (changed | new_version | F.col("_day").isNotNull()).alias("_touched"))
    )
    items = (
        staged_items.where("is_valid")
        .join(since(new_products, "product_id"), "product_id", "left")
        .select("order_item_id", "order_id", "product_id", "quantity", "unit_price", "_since", changed.alias("_changed"))
    )
    affected = F.col("_changed") | F.col("_touched") | new_version
    return items.join(orders, "order_id").where(affected).drop("_since", "_changed", "_touched")


def fact_sales_changes(facts: DataFrame, built: DataFrame) -> DataFrame:
    """Built items without a fact (their sales key is still NULL) and those that differ from theirs, which keep its key.

    Only the facts of built items are joined, so with few of these the fact
    table isn't shuffled.
    """
    incoming = built.select(*[c for c in FACT_COLUMNS if c != "sales_key"])
    of_built = facts.join(incoming.select("order_item_id"), "order_item_id", "left_semi")
    return upsert_changes(of_built.select(*FACT_COLUMNS, "_run"), incoming, FACT_UPSERT)


def facts_with_business_keys(facts: DataFrame, dim_customer: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Facts with the customer and product ids and version starts behind their surrogate keys."""
    cust = dim_customer.select("customer_key", "customer_id", F.col("effective_from").alias("customer_version_from"))
    prod = dim_product.select("product_key", "product_id", F.col("effective_from").alias("product_version_from"))
    return facts.join(cust, "customer_key", "left").join(prod, "product_key", "left")
