"""What a warehouse run writes: only changes, with the same result as building everything again (made-up shops)."""

import datetime as dt
import os
import random
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerforge.operators import dimensions as dims
from ledgerforge.operators import facts as fct
from ledgerforge.operators import merge
from ledgerforge.plans import change_tables
from ledgerforge.plans.warehouse import ALL_TABLES, Warehouse, _Run, fact_changes
from tests.test_warehouse import CAL, CUSTOMERS, D1, D2, ITEMS, OKAFOR, first_load, rerun, sources, ts, with_changes


def written(wh, run_id):
    """Rows that a run stored, per table that it wrote."""
    folders = {table: os.path.join(wh.root, table, f"run_id={run_id}") for table in ALL_TABLES}
    return {table: wh.spark.read.parquet(path).count() for table, path in folders.items() if os.path.exists(path)}


def test_runs_write_only_what_changes(spark, scratch):
    wh = first_load(spark, scratch)
    rerun(spark, wh)
    assert written(wh, 2) == {}
    rerun(spark, wh, items=[(4, 9300, 510, 11, Decimal("12.00"))])
    assert written(wh, 3) == {"stg_order_items": 1, "fact_sales": 1}
    # A new email closes one version and opens another; only the order after it sells to the new one.
    rerun(spark, wh, customers=[with_changes(OKAFOR, email="new@shop.test")], items=[(4, 9300, 510, 11, Decimal("12.00"))])
    assert written(wh, 4) == {"stg_customers": 1, "dim_customer": 2, "fact_sales": 2}
    assert wh.published("fact_sales").count() == 6

    feed = sorted(fact_changes(wh).collect(), key=lambda r: (r.run_ts, r.change))
    assert sorted(r.order_item_id for r in feed if r.change == "INSERT") == [1, 2, 3, 4, 5, 6]
    updates = sorted((r.order_item_id, r.sales_amount, r.previous_amount) for r in feed if r.change == "UPDATE")
    assert updates == [(4, Decimal("132.00"), Decimal("120.00")), (4, Decimal("132.00"), Decimal("132.00")), (5, Decimal("40.00"), Decimal("40.00"))]


def test_few_changes_are_stored_in_few_files(spark, scratch):
    wh = first_load(spark, scratch)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # as if each partition were large
    try:
        rerun(spark, wh, items=[(i, order, 510, 90 + i, Decimal("12.00")) for i, order in [(1, 9100), (2, 9100), (4, 9300), (5, 9300)]])
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    for table in ("stg_order_items", "fact_sales"):
        stored = spark.read.parquet(os.path.join(wh.root, table, "run_id=2")).select(F.input_file_name())
        assert (stored.count(), stored.distinct().count()) == (4, 1)


def test_affected_items_are_found_in_one_pass(spark):
    early, late = ts("2024-02-01 00:00:00"), ts("2024-08-01 00:00:00")
    items = spark.createDataFrame(
        [(1, 10, 5, 1), (2, 10, 6, 1), (3, 20, 5, 1), (4, 30, 5, 2), (5, 40, 5, 1), (6, 50, 5, 1)],
        "order_item_id long, order_id long, product_id long, _run long",
    ).selectExpr("*", "1 AS quantity", "1.50 AS unit_price", "true AS is_valid")
    orders = spark.createDataFrame(
        [(10, 71, late, 1), (20, 72, late, 1), (30, 71, early, 1), (40, 71, early, 2), (50, 72, early, 1)],
        "order_id long, customer_id long, order_date timestamp_ntz, _run long",
    ).withColumn("is_valid", F.lit(True))
    since = [ts("2024-07-01 00:00:00")]
    customers = spark.createDataFrame([(72, *since)], "customer_id long, effective_from timestamp_ntz")
    products = spark.createDataFrame([(6, *since)], "product_id long, effective_from timestamp_ntz")
    days = spark.createDataFrame([], "full_date date")
    found = fct.affected_items(items, orders, 2, customers, products, days)
    # A product's new version, a customer's, a changed item, and an item of a changed order.
    assert sorted(r.order_item_id for r in found.collect()) == [2, 3, 4, 5]
    assert found._jdf.queryExecution().optimizedPlan().toString().count("LogicalRDD [order_item_id") == 1


def made_up_extracts(seed, days):
    draw = random.Random(seed)
    customers, products, orders, items = {}, {}, {}, {}
    for number, day in enumerate(days):
        fresh = [{}, {}, {}, {}]
        for i in draw.sample(range(12), 6 if number else 9):
            email = draw.choice([None, f"c{i}@shop.test", f"c{i}@other.test"])
            fresh[0][i] = (i, draw.choice(["", None, "Ann"]), f"Name{i}", email, ts(f"202{draw.randint(2, 4)}-06-01 00:00:00"))
        for i in draw.sample(range(6), 3 if number else 5):
            fresh[1][i] = (i, f"Thing {draw.randint(1, 2)}", draw.choice(["tech", "Clothing", "toys"]), Decimal(draw.randint(1, 3)))
        for i in draw.sample(range(40), 10 if number else 25):
            time = ts("2024-03-01 12:00:00") + dt.timedelta(days=draw.randint(0, 700))
            fresh[2][i] = (i, draw.randrange(12), time, draw.choice(["done", "PEND", "lost"]))
        for i in draw.sample(range(90), 15 if number else 60):
            fresh[3][i] = (i, draw.randrange(40), draw.randrange(6), draw.randint(0, 3), Decimal(draw.randint(0, 3)))
        for known, new in zip((customers, products, orders, items), fresh):
            known.update(new)
        yield (day, *(list(new.values()) for new in fresh))


def state(wh):
    """All published tables, with business keys in the place of surrogate keys."""
    customers, products = wh.published("dim_customer"), wh.published("dim_product")
    facts = wh.published("fact_sales").join(customers.select("customer_key", "customer_id", F.col("effective_from").alias("c")), "customer_key")
    facts = facts.join(products.select("product_key", "product_id", F.col("effective_from").alias("p")), "product_key")
    tables = {table: wh.published(table) for table in ALL_TABLES} | {"fact_sales": facts}
    drop = ("customer_key", "product_key", "sales_key")
    return {table: sorted(map(repr, df.drop(*drop).select(sorted(set(df.columns) - set(drop))).collect())) for table, df in tables.items()}


def test_result_equals_full_rebuilds(spark, scratch, monkeypatch):
    days = [D1, dt.date(2025, 3, 1), dt.date(2025, 6, 1)]
    shop = sources(spark, list(made_up_extracts(1, days)))

    def after_all_runs(name):
        wh = Warehouse(spark, os.path.join(scratch, name))
        for number, day in enumerate(days):
            wh.run(shop, day, CAL[0], dt.date(2025, 1 + 4 * number, 28))  # the calendar grows too
        return wh

    stepwise = state(after_all_runs("changes"))
    monkeypatch.setattr(_Run, "follows", lambda self, table: False)
    monkeypatch.setattr(change_tables, "MOST_RUNS", 1)  # every run carries all rows over
    rebuilt = after_all_runs("rebuilt")
    assert state(rebuilt) == stepwise
    assert len(stepwise["fact_sales"]) > 5
    assert all(len(table.runs) == 1 for table in rebuilt.tables_of(rebuilt.log.latest_success()).values())


def test_tables_loaded_later_catch_up(spark, scratch):
    wh = Warehouse(spark, scratch + "/wh")
    src = sources(spark, [(D1, CUSTOMERS, [(510, "Bell", "tech", Decimal("12.50"))], [(9100, 71, ts("2024-02-10 10:00:00"), "DONE")], ITEMS[:1])])
    wh.run(src, D1, *CAL)
    changed = sources(spark, [(D1, [with_changes(OKAFOR, email="new@shop.test")], [(510, "Brass bell", "tech", Decimal("12.50"))], [(9100, 71, ts("2024-02-10 10:00:00"), "DONE")], ITEMS[:1])])
    wh.run(changed, D2, *CAL, tables=["stg_customers"])  # the dimension doesn't see this run
    wh.run(changed, D2, *CAL)
    assert wh.published("dim_customer").where("customer_id = 72 AND is_current").first().email == "new@shop.test"


def test_key_without_current_version_is_reopened(spark):
    then, now = ts("2024-01-01 00:00:00"), ts("2025-01-01 00:00:00")
    columns = "first_name string, last_name string, email string, created_date timestamp_ntz"
    dim = spark.createDataFrame(
        [(1, 71, "Noor", "Haddad", "noor@shop.test", then, then, now, False, 5)],
        f"customer_key long, customer_id long, {columns}, effective_from timestamp_ntz, effective_to timestamp_ntz, is_current boolean, _run long",
    )
    feed = spark.createDataFrame([(71, "Noor", "Haddad", "noor@shop.test", then)], f"customer_id long, {columns}")
    run = ts("2025-06-01 00:00:00")
    (row,) = dims.scd_changes(dim, feed, dims.CUSTOMER, F.lit(run).cast("timestamp_ntz")).collect()
    assert (row.customer_key, row.effective_from, row.effective_to, row.is_current, row._replaces) == (None, run, None, True, None)


def test_change_detection(spark):
    columns = "customer_id long, first_name string, last_name string, email string, created_date timestamp_ntz, is_valid boolean, validation_message string"
    row = (71, None, "Haddad", "noor@shop.test", ts("2024-01-01 00:00:00"), True, None)
    target = spark.createDataFrame([row, (72, *row[1:]), (73, *row[1:])], columns)
    incoming = spark.createDataFrame([(71, "", *row[2:]), (72, *row[1:3], None, *row[4:]), (74, *row[1:])], columns)
    found = merge.change_detection(target, incoming, merge.STAGING_CUSTOMERS)
    assert {(r.customer_id, r.change_kind) for r in found.collect()} == {(71, "unchanged"), (72, "changed"), (74, "new")}
