"""Warehouse runs on a small seed of customers, products and orders, and two-load scenarios (all made up)."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerforge.operators import staging
from ledgerforge.plans.runlog import run_status
from ledgerforge.plans.warehouse import (
    Warehouse,
    WarehouseRunError,
    WarehouseSources,
    facts_as_of,
    quarantined_rows,
    staged_missing_references,
)

D1 = dt.date(2024, 12, 31)
D2 = dt.date(2025, 1, 1)
CAL = (dt.date(2024, 1, 1), dt.date(2026, 12, 31))


def ts(s):
    return dt.datetime.fromisoformat(s)


# A shop made up for these tests.
OKAFOR = (72, None, "Okafor", " Okafor@Shop.test ", ts("2022-10-10 09:00:00"))
CUSTOMERS = [
    (71, "Noor", "Haddad", "noor@shop.test", ts("2021-02-03 00:00:00")), OKAFOR,
    (73, "Ines", "Prado", None, ts("2023-01-15 00:00:00")), (74, "Kai", "Berg", "kai@shop.test", ts("2023-06-30 00:00:00")),
]
PRODUCTS = [(510, "Bell", "tech", Decimal("12.50")), (520, "Rain cape", "Clothing", Decimal("40.00")), (530, "Toaster", "APPLIANCE", Decimal("33.30"))]
ORDERS = [
    (9100, 71, ts("2024-02-10 10:00:00"), "DONE"), (9200, 72, ts("2024-12-30 23:59:00"), "PEND"),
    (9300, 72, ts("2025-03-05 08:00:00"), "Pending"), (9400, 74, ts("2024-07-07 07:07:00"), "CANCEL"),
]
ITEMS = [
    (1, 9100, 510, 4, Decimal("12.50")), (2, 9100, 530, 1, Decimal("30.00")), (3, 9200, 520, 2, Decimal("40.00")),
    (4, 9300, 510, 10, Decimal("12.00")), (5, 9300, 520, 1, Decimal("40.00")), (6, 9400, 530, 3, Decimal("33.30")),
]


def with_changes(row, **changes):
    """A customer row with other values."""
    names = ["customer_id", "first_name", "last_name", "email", "created_date"]
    return tuple(changes.get(name, value) for name, value in zip(names, row))


def sources(spark, extracts):
    """extracts: list of (extract_date, customers, products, orders, items)."""
    c, p, o, i = [], [], [], []
    for day, cs, ps, os_, its in extracts:
        c += [(*r, day) for r in cs]
        p += [(pid, name, cat, price, ts("2022-06-01 00:00:00"), day) for pid, name, cat, price in ps]
        o += [(*r, day) for r in os_]
        i += [(*r, day) for r in its]
    return WarehouseSources(
        customers=spark.createDataFrame(c, "customer_id bigint, first_name string, last_name string, email string, created_date timestamp_ntz, extract_date date"),
        products=spark.createDataFrame(p, "product_id bigint, product_name string, category string, price decimal(10,2), creation_date timestamp_ntz, extract_date date"),
        orders=spark.createDataFrame(o, "order_id bigint, customer_id bigint, order_date timestamp_ntz, order_status string, extract_date date"),
        order_items=spark.createDataFrame(i, "order_item_id bigint, order_id bigint, product_id bigint, quantity int, unit_price decimal(10,2), extract_date date"),
    )


def first_load(spark, scratch, calendar=CAL):
    wh = Warehouse(spark, scratch + "/wh", key_buckets=4)
    src = sources(spark, [(D1, CUSTOMERS, PRODUCTS, ORDERS, ITEMS)])
    wh.run(src, D1, *calendar)
    return wh


def fact_summary(wh):
    row = wh.published("fact_sales").agg(F.count("*").alias("n"), F.sum("quantity").alias("q"), F.sum("sales_amount").alias("s")).first()
    return row.n, row.q, row.s


def test_first_load(spark, scratch):
    wh = first_load(spark, scratch)
    counts = {t: wh.published(t).count() for t in ["stg_customers", "stg_products", "stg_orders", "stg_order_items", "dim_customer", "dim_product", "dim_date"]}
    assert counts == {"stg_customers": 4, "stg_products": 3, "stg_orders": 4, "stg_order_items": 6, "dim_customer": 3, "dim_product": 3, "dim_date": 1096}
    invalid = wh.published("stg_customers").where("NOT is_valid").collect()
    assert [(r.customer_id, r.validation_message) for r in invalid] == [(73, "Email is missing")]
    assert fact_summary(wh) == (6, 21, Decimal("419.90"))
    assert wh.published("stg_customers").where("customer_id = 72").first().email == "okafor@shop.test"
    assert {r.month_name for r in wh.published("dim_date").where("month = 9").limit(1).collect()} == {"September"}


def test_orders_outside_the_calendar_have_no_facts(spark, scratch):
    wh = first_load(spark, scratch, calendar=(dt.date(2024, 1, 1), dt.date(2024, 12, 31)))
    assert sorted(r.order_item_id for r in wh.published("fact_sales").collect()) == [1, 2, 3, 6]


def rerun(spark, wh, customers=CUSTOMERS, products=PRODUCTS, orders=ORDERS, items=None, calendar=CAL, **kw):
    src = sources(spark, [(D1, CUSTOMERS, PRODUCTS, ORDERS, ITEMS), (D2, customers, products, orders, items or ITEMS)])
    return wh.run(src, D2, *calendar, **kw)


def snapshot(wh):
    return {t: sorted(map(tuple, wh.published(t).collect()), key=repr) for t in ["stg_customers", "dim_customer", "dim_product", "fact_sales"]}


def test_unchanged_rerun_changes_nothing(spark, scratch):
    wh = first_load(spark, scratch)
    before = snapshot(wh)
    event = rerun(spark, wh)
    assert event["status"] == "Success"
    assert snapshot(wh) == before


def test_new_email_versions_customer_and_facts_follow_order_time(spark, scratch):
    wh = first_load(spark, scratch)
    changed = [with_changes(OKAFOR, email="new@shop.test")]
    rerun(spark, wh, customers=changed)
    dim = wh.published("dim_customer").where("customer_id = 72").orderBy("effective_from").collect()
    assert [(r.email, r.effective_to, r.is_current) for r in dim] == [
        ("okafor@shop.test", ts("2025-01-01 00:00:00"), False), ("new@shop.test", None, True)]
    keys = {r.order_id: r.customer_key for r in wh.published("fact_sales").where("customer_key IS NOT NULL").collect()}
    assert keys[9200] == dim[0].customer_key and keys[9300] == dim[1].customer_key


def test_null_to_empty_first_name_is_no_change(spark, scratch):
    wh = first_load(spark, scratch)
    before = snapshot(wh)
    rerun(spark, wh, customers=[with_changes(OKAFOR, first_name="")])
    assert snapshot(wh) == before


def test_missing_email_invalidates_staging_only(spark, scratch):
    wh = first_load(spark, scratch)
    before = snapshot(wh)
    rerun(spark, wh, customers=[with_changes(CUSTOMERS[0], email=None)])
    after = snapshot(wh)
    assert after["dim_customer"] == before["dim_customer"] and after["fact_sales"] == before["fact_sales"]
    row = wh.published("stg_customers").where("customer_id = 71").first()
    assert row.is_valid is False and row.staged_date == ts("2025-01-01 00:00:00")


def test_customer_gaining_email_starts_at_creation(spark, scratch):
    wh = first_load(spark, scratch)
    rerun(spark, wh, customers=[with_changes(CUSTOMERS[2], email="ines@shop.test")])
    row = wh.published("dim_customer").where("customer_id = 73").first()
    assert row.effective_from == ts("2023-01-15 00:00:00") and row.is_current


def test_product_name_and_price_change(spark, scratch):
    wh = first_load(spark, scratch)
    sales_before = {r.order_item_id: r.sales_amount for r in wh.published("fact_sales").collect()}
    rerun(spark, wh, products=[(510, "Brass bell", "tech", Decimal("15.00"))])
    versions = wh.published("dim_product").where("product_id = 510").collect()
    assert len(versions) == 2 and {r.price for r in versions} == {Decimal("15.00")}
    assert {r.order_item_id: r.sales_amount for r in wh.published("fact_sales").collect()} == sales_before


def test_category_spacing_updates_staging_without_new_version(spark, scratch):
    wh = first_load(spark, scratch)
    rerun(spark, wh, products=[(510, "Bell", " tech", Decimal("12.50"))])
    assert wh.published("stg_products").where("product_id = 510").first().category == " tech"
    assert wh.published("dim_product").where("product_id = 510").count() == 1


def test_item_quantity_change_keeps_sales_key(spark, scratch):
    wh = first_load(spark, scratch)
    key = wh.published("fact_sales").where("order_item_id = 1").first().sales_key
    items = [(1, 9100, 510, 5, Decimal("12.50")), *ITEMS[1:]]
    rerun(spark, wh, items=items)
    row = wh.published("fact_sales").where("order_item_id = 1").first()
    assert (row.sales_key, row.sales_amount) == (key, Decimal("62.50"))


def test_item_becoming_invalid_keeps_old_fact(spark, scratch):
    wh = first_load(spark, scratch)
    items = [(1, 9100, 510, 0, Decimal("12.50")), *ITEMS[1:]]
    rerun(spark, wh, items=items)
    assert wh.published("fact_sales").where("order_item_id = 1").first().quantity == 4


def test_failed_run_publishes_nothing_and_is_logged(spark, scratch):
    wh = first_load(spark, scratch)
    before = snapshot(wh)
    changed = [with_changes(OKAFOR, email="new@shop.test")]
    with pytest.raises(WarehouseRunError):
        rerun(spark, wh, customers=changed, calendar=(CAL[1], CAL[0]))
    assert snapshot(wh) == before
    states = {r.run_id: (r.status, r.error_message is not None) for r in run_status(wh.run_log()).collect()}
    assert states == {1: ("Success", False), 2: ("Failed", True)}
    rerun(spark, wh, customers=changed)
    assert wh.published("dim_customer").where("customer_id = 72").count() == 2


def test_staging_changes_per_run(spark, scratch):
    from ledgerforge.plans.warehouse import staging_changes

    wh = first_load(spark, scratch)
    rerun(spark, wh, customers=[with_changes(OKAFOR, email="new@shop.test")])
    got = {(r.run_id, r.table_name): (r.n_inserted, r.n_updated, r.n_kept) for r in staging_changes(wh).collect()}
    assert got[(1, "stg_customers")] == (4, 0, 0)
    assert got[(2, "stg_customers")] == (0, 1, 3)
    assert got[(2, "stg_order_items")] == (0, 0, 6)


def test_corrected_extract_takes_effect_when_its_date_runs_again(spark, scratch):
    wh = Warehouse(spark, scratch + "/wh", key_buckets=4)
    free = [(pid, name, category, Decimal("0.00")) for pid, name, category, _ in PRODUCTS[:2]]
    wh.run(sources(spark, [(D1, CUSTOMERS, free, ORDERS, ITEMS[:3])]), D1, *CAL)
    # The toaster isn't delivered yet, so its item waits in quarantine.
    assert sorted(r.order_item_id for r in wh.published("fact_sales").collect()) == [1, 3]
    assert [tuple(r)[1:] for r in quarantined_rows(wh).collect()] == [("src_order_items", 2, "product_id", 530)]
    wh.run(sources(spark, [(D1, CUSTOMERS, PRODUCTS, ORDERS, ITEMS)]), dt.datetime(2024, 12, 31, 1), *CAL)
    assert fact_summary(wh) == (6, 21, Decimal("419.90"))
    assert {r.product_id: r.price for r in wh.published("dim_product").collect()} == {r[0]: r[3] for r in PRODUCTS}
    first = {r.order_item_id: (r.product_name, r.price) for r in facts_as_of(wh, ts("2024-12-31 00:00:00")).collect()}
    assert first == {1: ("Bell", Decimal("0.00")), 3: ("Rain cape", Decimal("0.00"))}
    assert wh.published("quarantine").count() == 0


def test_orders_of_unknown_customers_are_set_aside_and_reported(spark, scratch):
    wh = Warehouse(spark, scratch + "/wh", key_buckets=4)
    orders = [*ORDERS, (9500, 99, ts("2024-08-01 00:00:00"), "DONE")]
    items = [*ITEMS, (7, 9500, 510, 1, Decimal("12.50")), (8, 9999, 777, 1, Decimal("1.00"))]
    src = sources(spark, [(D1, CUSTOMERS, PRODUCTS, orders, items)])
    wh.run(src, D1, *CAL, tables=["stg_customers", "stg_products", "stg_orders", "stg_order_items"])
    assert sorted(tuple(r)[1:] for r in quarantined_rows(wh).collect()) == [
        ("src_order_items", 8, "order_id", 9999), ("src_order_items", 8, "product_id", 777), ("src_orders", 9500, "customer_id", 99)]
    assert sorted(r.order_item_id for r in wh.published("stg_order_items").collect()) == [1, 2, 3, 4, 5, 6, 7]
    # Item 7 is staged although its order isn't.
    assert [tuple(r)[1:] for r in staged_missing_references(wh).collect()] == [("order_items", 7, "order_id", 9500)]


def test_references_are_looked_up_once_per_item(spark):
    customers, orders = spark.createDataFrame([(71,)], "customer_id long"), spark.createDataFrame([(9100, 71), (9200, 79), (9300, None)], "order_id long, customer_id long")
    products = spark.createDataFrame([(510,), (None,)], "product_id long")
    items = spark.createDataFrame([(1, 9100, 510), (2, 9900, 510), (3, 9900, 599), (4, 9100, None)], "order_item_id long, order_id long, product_id long")
    marked = staging.with_known_references(items, orders, products)
    assert [r.order_item_id for r in marked.where("_has_order_id AND _has_product_id").collect()] == [1]
    missing = {tuple(r) for r in staging.missing_references(customers, orders, marked).collect()}
    assert missing == {
        ("src_orders", 9200, "customer_id", 79), ("src_orders", 9300, "customer_id", None), ("src_order_items", 2, "order_id", 9900),
        ("src_order_items", 3, "order_id", 9900), ("src_order_items", 3, "product_id", 599), ("src_order_items", 4, "product_id", None),
    }
