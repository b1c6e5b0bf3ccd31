"""Keyed upserts as sets of changed rows.

Parquet cannot be updated in place, so an upsert yields the rows to add to a
table kept as changes.  One join on the key decides per incoming row: insert it
when the key is new, let it replace the old row when a compared column changed,
otherwise leave the old row and its stamp.  Nothing is ever deleted.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerforge.functions.rules import any_differs


@dataclass(frozen=True)
class UpsertSpec:
    """Key, the columns compared for change, and the nullable strings where NULL equals ''."""

    key: str
    compare: Sequence[str]
    null_as_empty: Sequence[str] = field(default_factory=tuple)
    stamp: str | None = "staged_date"
    keep_from_target: Sequence[str] = field(default_factory=tuple)


STAGING_CUSTOMERS = UpsertSpec(
    "customer_id",
    ["first_name", "last_name", "email", "created_date", "is_valid", "validation_message"],
    ["first_name", "email", "validation_message"],
)
STAGING_PRODUCTS = UpsertSpec(
    "product_id",
    ["product_name", "category", "std_category", "price", "creation_date", "is_valid", "validation_message"],
    ["std_category", "validation_message"],
)
STAGING_ORDERS = UpsertSpec(
    "order_id",
    ["customer_id", "order_date", "order_status", "std_order_status", "is_valid", "validation_message"],
    ["std_order_status", "validation_message"],
)
STAGING_ORDER_ITEMS = UpsertSpec(
    "order_item_id",
    ["order_id", "product_id", "quantity", "unit_price", "is_valid", "validation_message"],
    ["validation_message"],
)


def change_detection(target: DataFrame, incoming: DataFrame, spec: UpsertSpec) -> DataFrame:
    """Per incoming key: 'new', 'changed' or 'unchanged' against the target."""
    t, i = target.alias("t"), incoming.alias("i")
    joined = i.join(t, F.col(f"t.{spec.key}") == F.col(f"i.{spec.key}"), "left")
    changed = any_differs("t", "i", spec.compare, spec.null_as_empty)
    kind = (
        F.when(F.col(f"t.{spec.key}").isNull(), F.lit("new"))
        .when(changed, F.lit("changed"))
        .otherwise(F.lit("unchanged"))
    )
    return joined.select(F.col(f"i.{spec.key}").alias(spec.key), kind.alias("change_kind"))


def upsert_changes(target: DataFrame, incoming: DataFrame, spec: UpsertSpec, stamp_value: Column | None = None) -> DataFrame:
    """The incoming rows that are new or changed, with ``_replaces``, the run whose row they replace.

    ``target`` has the run of each row in ``_run``; ``incoming`` must hold each
    key once.  With a stamp column, the rows carry ``stamp_value``.  The output
    has the target's columns, in the target's order.
    """
    t, i = target.alias("t"), incoming.alias("i")
    joined = i.join(t, F.col(f"t.{spec.key}") == F.col(f"i.{spec.key}"), "left")
    changed = F.col(f"t.{spec.key}").isNull() | any_differs("t", "i", spec.compare, spec.null_as_empty)

    def value(name: str) -> Column:
        if name == spec.stamp:
            return stamp_value
        return F.col(f"t.{name}" if name in spec.keep_from_target else f"i.{name}")

    columns = [value(name).alias(name) for name in target.columns if name != "_run"]
    return joined.where(changed).select(*columns, F.col("t._run").alias("_replaces"))
