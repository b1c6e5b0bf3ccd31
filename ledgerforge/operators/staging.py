"""Staging transforms of the warehouse sources.

Each stage standardizes one source state and flags invalid rows with ordered
validation messages; invalid rows are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerforge.functions.rules import Rule, joined_messages, lookup
from ledgerforge.schemas import (
    CATEGORY_MAP,
    MSG_CUSTOMER_AFTER_FIRST_ORDER,
    MSG_EMAIL_MISSING,
    MSG_ORDER_BEFORE_CUSTOMER,
    MSG_QUANTITY,
    MSG_UNIT_PRICE,
    MSG_UNKNOWN_CATEGORY,
    MSG_UNKNOWN_STATUS,
    ORDER_STATUS_MAP,
)


def _flagged(df: DataFrame, rules: list[Rule]) -> DataFrame:
    failed_any = F.lit(False)
    for rule in rules:
        failed_any = failed_any | F.coalesce(rule.failed, F.lit(False))
    return df.withColumns({"is_valid": ~failed_any, "validation_message": joined_messages(rules)})


def earliest_order_date(orders: DataFrame) -> DataFrame:
    """Per customer id among orders: earliest order time and number of orders."""
    return orders.groupBy("customer_id").agg(
        F.min("order_date").alias("first_order"), F.count(F.lit(1)).alias("n_orders")
    )


def stage_customers(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Lower-cased, trimmed email; invalid if email is missing or the customer postdates its first order.

    The earliest order per customer is aggregated before the join, so the
    join is one row to at most one row.
    """
    first_orders = orders.groupBy("customer_id").agg(F.min("order_date").alias("first_order"))
    joined = customers.join(first_orders, "customer_id", "left")
    rules = [
        Rule("email", F.col("email").isNull(), MSG_EMAIL_MISSING),
        Rule("created", F.col("created_date") > F.col("first_order"), MSG_CUSTOMER_AFTER_FIRST_ORDER),
    ]
    flagged = _flagged(joined, rules)
    return flagged.select(
        "customer_id", "first_name", "last_name", F.lower(F.trim("email")).alias("email"), "created_date",
        "is_valid", "validation_message",
    )


def stage_products(products: DataFrame) -> DataFrame:
    """Standard category from the lower-cased, trimmed raw category; unknown ones are invalid."""
    with_std = products.withColumn("std_category", lookup(CATEGORY_MAP, F.lower(F.trim("category"))))
    flagged = _flagged(with_std, [Rule("category", F.col("std_category").isNull(), MSG_UNKNOWN_CATEGORY)])
    return flagged.select(
        "product_id", "product_name", "category", "std_category", "price", "creation_date", "is_valid",
        "validation_message",
    )


def stage_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders of known customers with a standard status; invalid if unmapped or dated before the customer."""
    known = customers.select("customer_id", F.col("created_date").alias("_customer_created"))
    joined = orders.join(known, "customer_id", "inner")
    with_std = joined.withColumn("std_order_status", lookup(ORDER_STATUS_MAP, F.lower(F.trim("order_status"))))
    rules = [
        Rule("status", F.col("std_order_status").isNull(), MSG_UNKNOWN_STATUS),
        Rule("date", F.col("order_date") < F.col("_customer_created"), MSG_ORDER_BEFORE_CUSTOMER),
    ]
    return _flagged(with_std, rules).select(
        "order_id", "customer_id", "order_date", "order_status", "std_order_status", "is_valid", "validation_message"
    )


def stage_order_items(items: DataFrame) -> DataFrame:
    """Items flagged for non-positive quantity or unit price."""
    rules = [
        Rule("quantity", F.col("quantity") <= 0, MSG_QUANTITY),
        Rule("unit_price", F.col("unit_price") <= 0, MSG_UNIT_PRICE),
    ]
    return _flagged(items, rules).select(
        "order_item_id", "order_id", "product_id", "quantity", "unit_price", "is_valid", "validation_message"
    )


def with_known_references(items: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Items with ``_has_order_id`` and ``_has_product_id``: whether their order and product are there.

    ``orders`` and ``products`` hold each id once.
    """
    for parent, column in ((products, "product_id"), (orders, "order_id")):
        known = parent.select(column, F.lit(True).alias("_has"))
        items = items.join(known, column, "left").withColumn(f"_has_{column}", F.col("_has").isNotNull()).drop("_has")
    return items


def missing_references(customers: DataFrame, orders: DataFrame, items: DataFrame) -> DataFrame:
    """Orders and items that refer to a customer, order or product that isn't there.

    One row per source row and missing reference: table_name, row_id,
    column_name, missing_value.  A NULL reference counts as missing.  ``items``
    come from :func:`with_known_references`.
    """
    parts = [
        rows.select(
            F.lit(table).alias("table_name"), F.col(row_id).alias("row_id"), F.lit(column).alias("column_name"),
            F.col(column).alias("missing_value"),
        )
        for table, rows, row_id, column in [
            ("src_orders", orders.join(customers.select("customer_id"), "customer_id", "left_anti"), "order_id", "customer_id"),
            ("src_order_items", items.where("NOT _has_order_id"), "order_item_id", "order_id"),
            ("src_order_items", items.where("NOT _has_product_id"), "order_item_id", "product_id"),
        ]
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])
