"""The warehouse run: stage, version, calendar, facts; publish all or nothing; log.

Storage layout under a warehouse root::

    <root>/<table>/run_id=<N>/      the rows that a run inserted or changed
    <root>/quarantine/run_id=<N>/   source rows set aside for a missing reference
    <root>/_run_log/                append-only status events

A run compares the source state with the staged rows and adds only what
differs; dimensions take just the changed staged rows, and facts are built
just for items that a change can reach.  Keys, current versions and references
of the changes are checked, and only then a 'Success' event is appended that
lists, per table, the runs holding its rows.  Readers follow the latest
'Success' event, so a failed or interrupted run is never visible and the
previous state stays published.  Only one writer may run at a time.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerforge.functions.keys import assign_surrogate_keys, buckets_for
from ledgerforge.operators import dimensions as dims
from ledgerforge.operators import facts as fct
from ledgerforge.operators import merge, quality, staging
from ledgerforge.plans.change_tables import REPLACES, RUN, ChangeTable
from ledgerforge.plans.runlog import RunLog
from ledgerforge.schemas import RUN_SUCCESS
from ledgerforge.sources.extracts import state_as_of

SOURCE_KEYS = {"customers": "customer_id", "products": "product_id", "orders": "order_id", "order_items": "order_item_id"}
STAGING_TABLES = ["stg_customers", "stg_products", "stg_orders", "stg_order_items"]
ALL_TABLES = STAGING_TABLES + ["dim_customer", "dim_product", "dim_date", "fact_sales"]

# Tables a table needs from the same run.
DEPENDENCIES = {
    "stg_customers": [],
    "stg_products": [],
    "stg_orders": [],
    "stg_order_items": [],
    "dim_customer": ["stg_customers"],
    "dim_product": ["stg_products"],
    "dim_date": [],
    "fact_sales": ["stg_order_items", "stg_orders", "dim_customer", "dim_product", "dim_date"],
}

DEFAULT_CALENDAR = (dt.date(2024, 1, 1), dt.date(2026, 12, 31))

# What tells the rows of a table apart, and the surrogate keys that tables assign.
KEYS = {
    "stg_customers": "customer_id", "stg_products": "product_id", "stg_orders": "order_id",
    "stg_order_items": "order_item_id", "dim_customer": "customer_key", "dim_product": "product_key",
    "dim_date": "date_key", "fact_sales": "order_item_id", "quarantine": "row_id",
}
SURROGATE_KEYS = {"dim_customer": "customer_key", "dim_product": "product_key", "fact_sales": "sales_key"}
# In a rollback's event: the first run that it undoes.
UNDOES = "undoes"


class WarehouseRunError(RuntimeError):
    """A warehouse run failed; nothing of it was published."""


@dataclass(frozen=True)
class WarehouseSources:
    """The four source tables, every extract included (extract_date marks each extract)."""

    customers: DataFrame
    products: DataFrame
    orders: DataFrame
    order_items: DataFrame


def with_dependencies(tables: Iterable[str]) -> list[str]:
    wanted: set[str] = set()
    stack = list(tables)
    while stack:
        table = stack.pop()
        if table not in wanted:
            wanted.add(table)
            stack.extend(DEPENDENCIES[table])
    return [t for t in ALL_TABLES if t in wanted]


def _staging_schema(incoming: DataFrame) -> T.StructType:
    fields = []
    for f in incoming.schema.fields:
        if f.name == "is_valid":
            fields.append(T.StructField("staged_date", T.TimestampNTZType()))
        fields.append(T.StructField(f.name, f.dataType, True))
    return T.StructType(fields)


def run_timestamp(at: dt.datetime) -> F.Column:
    """A run's time as a zone-less timestamp literal."""
    return F.lit(at.isoformat(sep=" ")).cast("timestamp_ntz")


class Warehouse:
    """Tables kept as changes plus a run log; see the module docstring."""

    def __init__(self, spark: SparkSession, root: str, key_buckets: int | None = None):
        self.spark = spark
        self.root = root
        self.log = RunLog(spark, os.path.join(root, "_run_log"))
        self.key_buckets = key_buckets

    def tables_of(self, event: dict | None) -> dict[str, ChangeTable]:
        """The tables as a 'Success' event published them; none without an event."""
        if not event:
            return {}
        return {
            table: ChangeTable(
                self.spark, os.path.join(self.root, table), KEYS[table],
                tuple(int(run) for run in event["details"][f"runs:{table}"].split(",")),
                event["counts"][table], event["counts"][f"stored:{table}"],
            )
            for table in event["snapshots"]
        }

    def published(self, table: str) -> DataFrame | None:
        """The table as of the latest successful run, or None if never published."""
        found = self.tables_of(self.log.latest_success()).get(table)
        return None if found is None else found.rows()

    def run_log(self) -> DataFrame:
        return self.log.events()

    def run(
        self,
        sources: WarehouseSources,
        run_ts: dt.date,
        calendar_start: dt.date = DEFAULT_CALENDAR[0],
        calendar_end: dt.date = DEFAULT_CALENDAR[1],
        tables: Iterable[str] = ALL_TABLES,
        raise_on_failure: bool = True,
    ) -> dict:
        """One run at ``run_ts`` (a date means its midnight) over the source state as of that day.

        The state is built from all extracts up to that day, so an extract that
        was completed or corrected after an earlier run takes effect.

        The calendar arguments only extend the calendar; they never filter
        sources.  Returns the final log event as a dict.
        """
        tables = with_dependencies(tables)
        run_id, published = self.log.next_run_and_published()
        run_time = run_ts if isinstance(run_ts, dt.datetime) else dt.datetime.combine(run_ts, dt.time())
        self.log.start(run_id, run_time)
        event = {"run_id": run_id, "run_ts": run_time}
        run = _Run(self, run_id, run_time, published)
        try:
            run.load(sources, calendar_start, calendar_end, tables)
            details = {f"runs:{name}": ",".join(map(str, table.runs)) for name, table in run.tables.items()}
            self.log.succeed(run_id, run_time, snapshots=run.loaded, counts=run.counts, details=details)
            event.update(status=RUN_SUCCESS, error_message=None, snapshots=run.loaded, counts=run.counts)
        except Exception as error:
            before = {name: dict((published or {}).get(name, {})) for name in ("snapshots", "counts")}
            message = f"{type(error).__name__}: {error}"
            self.log.fail(run_id, message, run_time, **before)
            event.update(status="Failed", error_message=message, **before)
            if raise_on_failure:
                raise WarehouseRunError(f"warehouse run {run_id} failed: {error}") from error
        finally:
            run.release()
        return event

    def rollback(self, run_id: int) -> dict:
        """Publish the tables again as they were before a successful run, and return the event that does.

        Runs after ``run_id`` built on it and are undone with it.  All stay in
        the log, and what they wrote stays in its folders, unread.
        """
        standing = standing_runs(self)
        if run_id not in [event["run_id"] for event in standing]:
            raise ValueError(f"run {run_id} hasn't succeeded or is undone already")
        undone = next(event for event in standing if event["run_id"] == run_id)
        before = [event for event in standing if event["run_id"] < run_id]
        state = before[-1] if before else {"snapshots": {}, "counts": {}, "details": {}}
        number = self.log.next_run_id()
        published = {"snapshots": state["snapshots"], "counts": state["counts"], "details": state["details"] | {UNDOES: str(run_id)}}
        self.log.start(number, undone["run_ts"], {UNDOES: str(run_id)})
        self.log.succeed(number, undone["run_ts"], **published)
        return {"run_id": number, "run_ts": undone["run_ts"], "status": RUN_SUCCESS, "error_message": None} | published


class _Run:
    """The tables as one run finds and changes them."""

    def __init__(self, warehouse: Warehouse, run_id: int, run_time: dt.datetime, published: dict | None):
        self.warehouse, self.spark = warehouse, warehouse.spark
        self.run_id, self.run_time, self.stamp = run_id, run_time, run_timestamp(run_time)
        self.tables = warehouse.tables_of(published)
        # The last run that loaded each table, whether it changed anything or not.
        self.before: dict[str, int] = dict(published["snapshots"]) if published else {}
        self.loaded = dict(self.before)
        self.counts: dict[str, int] = dict(published["counts"]) if published else {}
        self.cached: list[DataFrame] = []

    def keep(self, df: DataFrame) -> DataFrame:
        """``df`` cached until the run ends, for steps that read it several times."""
        self.cached.append(df.persist())
        return df

    def release(self) -> None:
        for df in self.cached:
            df.unpersist()

    def versions(self, table: str, schema: T.StructType) -> DataFrame:
        if table in self.tables:
            return self.tables[table].versions()
        return self.spark.createDataFrame([], T.StructType([*schema, T.StructField(RUN, T.LongType())]))

    def rows(self, table: str) -> DataFrame:
        return self.tables[table].rows()

    def changes(self, table: str) -> DataFrame:
        return self.tables[table].changes(self.run_id)

    def follows(self, table: str) -> bool:
        """Whether this run's changes are all that ``table`` hasn't seen yet of the tables it depends on."""
        return table in self.before and all(self.before.get(other) == self.before[table] for other in DEPENDENCIES[table])

    def add(self, table: str, changes: DataFrame, natural_key: list[str] | None = None) -> None:
        """Store a run's changes of a table, with surrogate keys for new rows if the table assigns them.

        Files are as few as the rows allow: readers take a small file for one of 4 MB, so with
        many of them most rows fall to a few tasks.
        """
        changes = self.keep(changes)
        count, inserted = changes.agg(F.count("*"), F.count_if(F.col(REPLACES).isNull())).first()
        surrogate = SURROGATE_KEYS.get(table)
        if surrogate:
            largest = self.counts.get(f"max_key:{table}", 0)
            self.counts[f"max_key:{table}"] = largest + inserted
            new = changes.where(F.col(REPLACES).isNull()).drop(surrogate)
            keyed = assign_surrogate_keys(new, surrogate, natural_key, largest, self.warehouse.key_buckets or buckets_for(inserted))
            changed = changes.where(F.col(REPLACES).isNotNull()).repartition(buckets_for(count - inserted))
            changes = changed.unionByName(keyed)
        else:
            changes = changes.coalesce(buckets_for(count))
        old = self.tables.get(table) or ChangeTable(self.spark, os.path.join(self.warehouse.root, table), KEYS[table])
        now = old.add(self.run_id, changes, count, inserted)
        self.tables[table], self.loaded[table] = now, self.run_id
        self.counts |= {table: now.live, f"stored:{table}": now.stored}

    def stage(self, table: str, incoming: DataFrame, spec: merge.UpsertSpec) -> None:
        target = self.versions(table, _staging_schema(incoming))
        self.add(table, merge.upsert_changes(target, incoming, spec, self.stamp))

    def version(self, table: str) -> None:
        """Bring a dimension up to date with the staged rows that changed since it was last loaded."""
        spec, feed_of, source = {
            "dim_customer": (dims.CUSTOMER, dims.customer_feed, "stg_customers"),
            "dim_product": (dims.PRODUCT, dims.product_feed, "stg_products"),
        }[table]
        feed = feed_of(self.changes(source) if self.follows(table) else self.rows(source))
        known = self.versions(table, dims.dimension_schema(spec, feed.schema)).join(feed.select(spec.key), spec.key, "left_semi")
        self.add(table, dims.scd_changes(known, feed, spec, self.stamp), [spec.key, "effective_from"])

    def extend_calendar(self, start: dt.date, end: dt.date) -> None:
        missing = dims.missing_days(self.spark, self.versions("dim_date", dims.DATE_SCHEMA), start, end)
        self.add("dim_date", dims.calendar_rows(missing).withColumn(REPLACES, F.lit(None).cast("bigint")))

    def sell(self) -> None:
        """Build the facts of the items that this run's changes can reach."""
        staged = [self.tables[table].versions() for table in ("stg_order_items", "stg_orders")]
        if self.follows("fact_sales"):
            new_versions = [self.changes(table).where(F.col(REPLACES).isNull()) for table in ("dim_customer", "dim_product")]
            items = fct.affected_items(*staged, self.run_id, *new_versions, self.changes("dim_date"))
        else:
            items = fct.valid_order_items(*staged)
        built = self.keep(fct.facts_of_items(items, *(self.rows(table) for table in ("dim_customer", "dim_product", "dim_date"))))
        facts = self.versions("fact_sales", fct.FACT_SCHEMA)
        self.add("fact_sales", fct.fact_sales_changes(facts, built), ["order_item_id"])

    def load(self, sources: WarehouseSources, calendar_start: dt.date, calendar_end: dt.date, tables: list[str]) -> None:
        customers, products, orders, items = (
            state_as_of(getattr(sources, name), key, self.run_time.date()).drop("last_extract")
            for name, key in SOURCE_KEYS.items()
        )
        customers, products, orders = (self.keep(state) for state in (customers, products, orders))
        items = self.keep(staging.with_known_references(items, orders, products))

        def stage_items() -> None:
            known = items.where("_has_order_id AND _has_product_id")
            self.stage("stg_order_items", staging.stage_order_items(known), merge.STAGING_ORDER_ITEMS)

        def set_aside() -> None:
            """What is missing now; earlier runs' findings stay in their own folders."""
            self.tables.pop("quarantine", None)
            missing = staging.missing_references(customers, orders, items)
            self.add("quarantine", missing.withColumn(REPLACES, F.lit(None).cast("bigint")))

        references = not {"stg_orders", "stg_order_items"}.isdisjoint(tables)
        # Steps of one phase are independent, so their Spark jobs are submitted concurrently.
        phases = [
            {
                "stg_customers": lambda: self.stage("stg_customers", staging.stage_customers(customers, orders), merge.STAGING_CUSTOMERS),
                "stg_products": lambda: self.stage("stg_products", staging.stage_products(products), merge.STAGING_PRODUCTS),
                "stg_orders": lambda: self.stage("stg_orders", staging.stage_orders(orders, customers), merge.STAGING_ORDERS),
                "stg_order_items": stage_items,
                "quarantine": set_aside,
            },
            {
                "dim_customer": lambda: self.version("dim_customer"),
                "dim_product": lambda: self.version("dim_product"),
                "dim_date": lambda: self.extend_calendar(calendar_start, calendar_end),
            },
            {"fact_sales": self.sell},
        ]
        for phase in phases:
            steps = [step for table, step in phase.items() if table in tables or table == "quarantine" and references]
            with ThreadPoolExecutor(max_workers=max(1, len(steps))) as pool:
                list(pool.map(lambda step: step(), steps))
        self.check(tables)

    def check(self, tables: list[str]) -> None:
        """Keys, single current versions and references of what the run changed, in one job; raises on a violation."""
        changed = {table: self.changes(table) for table in tables if self.run_id in self.tables[table].runs}
        checks = {f"{table} key": rows.groupBy(KEYS[table]).count().where("count > 1") for table, rows in changed.items()}
        for table, key in (("dim_customer", "customer_id"), ("dim_product", "product_id")):
            if table in changed:
                versions = self.rows(table).join(changed[table].select(key), key, "left_semi")
                checks[f"{table} current"] = quality.check_single_current(versions, key)
        if "fact_sales" in changed:
            facts = changed["fact_sales"]
            checks["fact key"] = facts.groupBy("sales_key").count().where("count > 1")
            for table in ("dim_customer", "dim_product", "dim_date"):
                checks[f"fact {table}"] = quality.check_foreign_key(facts, self.rows(table), KEYS[table], KEYS[table])
        if checks:
            found = _union([violations.select(F.lit(name).alias("name")) for name, violations in checks.items()])
            failed = sorted(row["name"] for row in found.distinct().collect())
            if failed:
                raise WarehouseRunError(f"constraint violations: {', '.join(failed)}")


def _union(parts: list[DataFrame]) -> DataFrame:
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def standing_runs(warehouse: Warehouse) -> list[dict]:
    """Events of the successful runs that no rollback has undone, in order."""
    events = warehouse.run_log().where(F.col("status") == RUN_SUCCESS).orderBy("run_id")
    standing: list[dict] = []
    for event in events.collect():
        undone = event["details"].get(UNDOES)
        if undone is None:
            standing.append(event.asDict(recursive=True))
        else:
            standing = [run for run in standing if run["run_id"] < int(undone)]
    return standing


def staging_changes(warehouse: Warehouse) -> DataFrame:
    """Per successful run and staging table: keys inserted, keys updated and keys kept.

    Only the rows that runs changed are read; the others were kept.
    """
    parts = []
    for event in standing_runs(warehouse):
        tables = warehouse.tables_of(event)
        for name in STAGING_TABLES:
            if name in tables:
                inserted = F.count_if(F.col(REPLACES).isNull())
                updated = F.count_if(F.col(REPLACES).isNotNull())
                parts.append(
                    tables[name].changes(event["run_id"]).agg(
                        inserted.alias("n_inserted"), updated.alias("n_updated"),
                        (F.lit(tables[name].live).cast("bigint") - inserted - updated).alias("n_kept"),
                    ).select(
                        F.lit(event["run_id"]).cast("bigint").alias("run_id"), run_timestamp(event["run_ts"]).alias("run_ts"),
                        F.lit(name).alias("table_name"), "n_inserted", "n_updated", "n_kept",
                    )
                )
    if not parts:
        return warehouse.spark.createDataFrame(
            [], "run_id bigint, run_ts timestamp_ntz, table_name string, n_inserted bigint, n_updated bigint, n_kept bigint"
        )
    return _union(parts)


def successful_runs(warehouse: Warehouse) -> list[tuple[dt.datetime, dict[str, DataFrame]]]:
    """Time and published tables of each successful run, in order."""
    return [
        (event["run_ts"], {name: table.rows() for name, table in warehouse.tables_of(event).items()})
        for event in standing_runs(warehouse)
    ]


def quarantined_rows(warehouse: Warehouse) -> DataFrame:
    """What each successful run set aside: a row per source row and missing reference."""
    return _union(
        [
            tables["quarantine"].select(run_timestamp(at).alias("run_ts"), "*")
            for at, tables in successful_runs(warehouse)
            if "quarantine" in tables
        ]
    )


def staged_missing_references(warehouse: Warehouse) -> DataFrame:
    """Staged orders and items of each successful run whose customer, order or product isn't staged."""
    parts = []
    for at, tables in successful_runs(warehouse):
        customers, products, orders, items = (tables[name] for name in STAGING_TABLES)
        found = staging.missing_references(customers, orders, staging.with_known_references(items, orders, products))
        parts.append(
            found.select(
                run_timestamp(at).alias("run_ts"), F.regexp_replace("table_name", "^src_", "").alias("child_table"),
                F.col("row_id").alias("child_id"), "column_name", "missing_value",
            )
        )
    return _union(parts)


def facts_as_of(warehouse: Warehouse, at: dt.datetime) -> DataFrame:
    """The facts that the latest successful run at ``at`` published, with their customers and products as published then."""
    tables = [tables for run_ts, tables in successful_runs(warehouse) if run_ts == at]
    if not tables:
        raise ValueError(f"no successful run at {at}")
    customers = tables[-1]["dim_customer"].select("customer_key", "customer_id", "first_name", "last_name", "email")
    products = tables[-1]["dim_product"].select("product_key", "product_id", "product_name", "category", "price")
    joined = tables[-1]["fact_sales"].join(customers, "customer_key", "left").join(products, "product_key", "left")
    return joined.select(
        "order_item_id", "order_id", *customers.columns[1:], *products.columns[1:], "date_key", "quantity", "unit_price",
        "sales_amount",
    )


def fact_changes(warehouse: Warehouse) -> DataFrame:
    """The facts that each successful run inserted or changed, as the run left them, for copies kept elsewhere.

    Applied in order, the runs' rows build the fact table.  Only what a run
    wrote is read, with the amounts before it of just those facts.
    """
    parts, before = [], None
    for event in standing_runs(warehouse):
        tables = warehouse.tables_of(event)
        if "fact_sales" not in tables:
            continue
        changed = tables["fact_sales"].changes(event["run_id"])
        found = fct.facts_with_business_keys(changed, tables["dim_customer"].rows(), tables["dim_product"].rows())
        if before is None:
            found = found.withColumn("previous_amount", F.lit(None).cast("decimal(12,2)"))
        else:
            old = before.rows().select("order_item_id", F.col("sales_amount").alias("previous_amount"))
            found = found.join(old.join(changed.select("order_item_id"), "order_item_id", "left_semi"), "order_item_id", "left")
        parts.append(
            found.select(
                run_timestamp(event["run_ts"]).alias("run_ts"), "order_item_id",
                F.when(F.col(REPLACES).isNull(), "INSERT").otherwise("UPDATE").alias("change"), "order_id", "customer_id",
                "customer_version_from", "product_id", "product_version_from", "date_key", "quantity", "unit_price",
                "sales_amount", "previous_amount",
            )
        )
        before = tables["fact_sales"]
    if not parts:
        raise ValueError("no successful run has loaded facts")
    return _union(parts)


def run_log_table(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """The final event per run with one count column per table."""
    events = warehouse.run_log()
    final = events.where(F.col("status") != "Running")
    return final.select(
        "run_id", "run_ts", "status", "error_message",
        *[F.try_element_at("counts", F.lit(t)).alias(f"n_{t}") for t in ALL_TABLES],
    )
