"""Sales reports over a small published warehouse, worked out by hand."""

import datetime as dt
from decimal import Decimal

import pytest

from ledgerforge.jobs import warehouse as jobs

# Customer 7 has two versions; product 5 changed its category; order 12 has lost its status.
TABLES = {
    "dim_customer": ("customer_key long, customer_id long, effective_from date", [(1, 7, None), (2, 7, None), (3, 8, None)]),
    "dim_product": (
        "product_key long, product_id long, category string, effective_from date",
        [(1, 5, "Technology", None), (2, 5, "Clothing", None), (3, 6, "Clothing", None)],
    ),
    "stg_orders": ("order_id long, std_order_status string", [(10, "Completed"), (11, "Cancelled"), (12, None), (13, "Completed")]),
    "fact_sales": (
        "order_item_id long, order_id long, customer_key long, product_key long, date_key int, quantity int, sales_amount decimal(18,2)",
        [
            (100, 10, 1, 1, 20250131, 2, Decimal("20.00")),
            (101, 10, 1, 3, 20250131, 1, Decimal("5.50")),
            (102, 11, 2, 2, 20250201, 3, Decimal("9.00")),
            (103, 12, 3, 3, 20250228, 1, Decimal("5.25")),
            (104, 13, 3, 2, 20260201, 4, Decimal("12.00")),
        ],
    ),
}


@pytest.fixture
def small_warehouse(spark, monkeypatch):
    class Published:
        def published(self, table):
            schema, rows = TABLES[table]
            return spark.createDataFrame(rows, schema)

    monkeypatch.setattr(jobs, "replay", lambda *_: Published())


def test_months_use_the_category_of_the_version_sold(spark, small_warehouse):
    assert {tuple(row) for row in jobs.monthly_sales_by_category(spark, "").collect()} == {
        (2025, 1, "Technology", 1, 2, Decimal("20.00")), (2025, 1, "Clothing", 1, 1, Decimal("5.50")),
        (2025, 2, "Clothing", 2, 4, Decimal("14.25")), (2026, 2, "Clothing", 1, 4, Decimal("12.00")),
    }


def test_lifetime_sales_join_a_customers_versions(spark, small_warehouse):
    assert {tuple(row) for row in jobs.customer_lifetime_sales(spark, "").collect()} == {
        (7, 2, 3, Decimal("34.50"), dt.date(2025, 1, 31), 2), (8, 2, 2, Decimal("17.25"), dt.date(2025, 2, 28), 1),
    }


def test_cancelled_orders_and_orders_without_status_count(spark, small_warehouse):
    assert {tuple(row) for row in jobs.sales_by_order_status(spark, "").collect()} == {
        ("Completed", 2, 3, Decimal("37.50")), ("Cancelled", 1, 1, Decimal("9.00")), (None, 1, 1, Decimal("5.25")),
    }
