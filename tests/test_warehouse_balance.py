"""Undoing warehouse runs, and balancing source sales against facts (made-up shop)."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerforge.operators.facts import sales_control_totals
from ledgerforge.plans.warehouse import ALL_TABLES, fact_changes
from tests.compare import rows_of_spark
from tests.test_warehouse import ITEMS, OKAFOR, first_load, rerun, with_changes


def tables(wh):
    return {table: rows_of_spark(wh.published(table)) for table in ALL_TABLES}


def test_an_undone_run_leaves_nothing(spark, scratch):
    wh = first_load(spark, scratch)
    before = tables(wh)
    wrong = [(*item[:3], item[3] + 1, item[4]) for item in ITEMS]
    rerun(spark, wh, customers=[with_changes(OKAFOR, email="x@shop.test")], items=wrong)
    rerun(spark, wh, customers=[with_changes(OKAFOR, email="y@shop.test")])
    assert tables(wh) != before
    event = wh.rollback(2)
    assert (event["run_id"], event["counts"]["fact_sales"]) == (4, 6)
    assert tables(wh) == before
    assert wh.run_log().where("run_id = 2 AND status = 'Success'").count() == 1
    for gone in (2, 3, 4, 9):
        with pytest.raises(ValueError, match="undone"):
            wh.rollback(gone)

    rerun(spark, wh, items=[(4, 9300, 510, 11, Decimal("12.00"))])
    assert [row.quantity for row in wh.published("fact_sales").where("order_item_id = 4").collect()] == [11]
    assert fact_changes(wh).where("change = 'UPDATE'").count() == 1
    wh.rollback(5)
    assert tables(wh) == before
    wh.rollback(1)
    assert wh.published("fact_sales") is None


def test_each_item_is_sold_or_left_out_for_one_reason(spark):
    def table(schema, *rows):
        return spark.createDataFrame(list(rows), schema)

    price = Decimal("2.50")
    found = sales_control_totals(
        table("order_item_id long, order_id long, quantity int, unit_price decimal(10,2)",
              *[(item, order, 2, price) for item, order in [(1, 10), (2, 10), (3, 10), (4, 11), (5, 12), (6, 10), (7, 10)]], (8, 10, -1, price)),
        # Item 2 misses two references.
        table("table_name string, row_id long, column_name string", ("src_order_items", 2, "order_id"),
              ("src_order_items", 2, "product_id"), ("src_orders", 1, "customer_id")),
        table("order_item_id long, is_valid boolean", *[(item, True) for item in (1, 2, 4, 5, 6, 7)], (3, False), (8, False)),
        table("order_id long, is_valid boolean", (10, True), (12, False)),
        table("order_item_id long, reason string", (6, "NO_CUSTOMER_VERSION")),
        table("order_item_id long, sales_amount decimal(12,2)", (1, Decimal("5.00")), (7, Decimal("5.00")), (8, Decimal("2.50"))),
    )
    assert {(row.outcome, row.has_fact): tuple(row)[2:] for row in found.withColumn("n_items", F.col("n_items").cast("int")).collect()} == {
        ("SOLD", True): (2, Decimal("10.00"), Decimal("10.00")),
        ("ITEM_SET_ASIDE", False): (1, Decimal("5.00"), Decimal("0.00")),
        ("INVALID_ITEM", False): (1, Decimal("5.00"), Decimal("0.00")),
        ("INVALID_ITEM", True): (1, Decimal("-2.50"), Decimal("2.50")),
        ("ORDER_SET_ASIDE", False): (1, Decimal("5.00"), Decimal("0.00")),
        ("INVALID_ORDER", False): (1, Decimal("5.00"), Decimal("0.00")),
        ("NO_CUSTOMER_VERSION", False): (1, Decimal("5.00"), Decimal("0.00")),
    }
