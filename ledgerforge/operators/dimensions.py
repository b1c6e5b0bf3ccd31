"""Slowly changing dimensions, the calendar and versioned lookups.

A dimension version is valid on [effective_from, effective_to); a NULL end
means open.  Type 1 columns are overwritten on every version of a key; a
change in a Type 2 column closes the current version at the run time and
opens a new one.  A key seen for the first time starts at its business
creation date; a key with history but no current version is reopened at the
run time.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerforge.functions.rules import differs, differs_null_as_empty


@dataclass(frozen=True)
class DimensionSpec:
    """Columns of one SCD dimension."""

    surrogate: str
    key: str
    type1: Sequence[str]
    type2: Sequence[str]
    created: str
    null_as_empty: Sequence[str] = ()

    @property
    def columns(self) -> list[str]:
        order = [self.surrogate, self.key]
        return order + self.attribute_order + ["effective_from", "effective_to", "is_current"]

    @property
    def attribute_order(self) -> list[str]:
        return list(self._attribute_order)

    _attribute_order: Sequence[str] = ()


CUSTOMER = DimensionSpec(
    surrogate="customer_key",
    key="customer_id",
    type1=["created_date"],
    type2=["first_name", "last_name", "email"],
    created="created_date",
    null_as_empty=["first_name", "email"],
    _attribute_order=["first_name", "last_name", "email", "created_date"],
)
PRODUCT = DimensionSpec(
    surrogate="product_key",
    key="product_id",
    type1=["price", "creation_date"],
    type2=["product_name", "category"],
    created="creation_date",
    _attribute_order=["product_name", "category", "price", "creation_date"],
)


def dimension_schema(spec: DimensionSpec, feed_schema: T.StructType) -> T.StructType:
    fields = {f.name: f for f in feed_schema.fields}
    out = [T.StructField(spec.surrogate, T.LongType()), T.StructField(spec.key, fields[spec.key].dataType)]
    out += [T.StructField(c, fields[c].dataType) for c in spec.attribute_order]
    out += [
        T.StructField("effective_from", T.TimestampNTZType()),
        T.StructField("effective_to", T.TimestampNTZType()),
        T.StructField("is_current", T.BooleanType()),
    ]
    return T.StructType(out)


def customer_feed(staged_customers: DataFrame) -> DataFrame:
    """Valid staged customers."""
    return staged_customers.where("is_valid").select("customer_id", *CUSTOMER.attribute_order)


def product_feed(staged_products: DataFrame) -> DataFrame:
    """Valid staged products, with the standard category as the category."""
    return staged_products.where("is_valid").select(
        "product_id", "product_name", F.col("std_category").alias("category"), "price", "creation_date"
    )


def _type2_differs(spec: DimensionSpec, a: str, b: str) -> Column:
    result = F.lit(False)
    for c in spec.type2:
        x, y = F.col(f"{a}.{c}"), F.col(f"{b}.{c}")
        result = result | (differs_null_as_empty(x, y) if c in spec.null_as_empty else differs(x, y))
    return result


def scd_changes(dim: DataFrame, feed: DataFrame, spec: DimensionSpec, run_ts: Column) -> DataFrame:
    """What one run changes: Type 1 overwrites, Type 2 close-and-open, reopened and first versions.

    The existing versions of the feed's keys (``dim``, with the run of each row
    in ``_run``) and the feed are unioned and windowed by business key, a
    single shuffle; each key sees its feed row and its current version side by
    side.  A business key holds a handful of versions, so no window partition
    grows with the data.  Changed versions name the run they replace in
    ``_replaces``; new ones have no surrogate key yet.
    """
    attrs = spec.attribute_order
    none = F.lit(None)
    dim_rows = dim.select(spec.surrogate, spec.key, *attrs, "effective_from", "effective_to", "is_current", "_run", F.lit(False).alias("_feed"))
    feed_rows = feed.select(
        none.cast("bigint").alias(spec.surrogate), spec.key, *attrs, none.cast("timestamp_ntz").alias("effective_from"),
        none.cast("timestamp_ntz").alias("effective_to"), none.cast("boolean").alias("is_current"),
        none.cast("bigint").alias("_run"), F.lit(True).alias("_feed"),
    )
    by_key = Window.partitionBy(spec.key)
    is_feed = F.col("_feed")
    feed_values = F.first(F.when(is_feed, F.struct(*attrs)), ignorenulls=True).over(by_key)
    current_values = F.first(F.when(~is_feed & F.col("is_current"), F.struct(*attrs)), ignorenulls=True).over(by_key)
    has_history = F.max(~is_feed).over(by_key)
    rows = dim_rows.unionByName(feed_rows).withColumns({"_f": feed_values, "_c": current_values, "_hist": has_history})

    in_feed, has_current = F.col("_f").isNotNull(), F.col("_c").isNotNull()
    type2_changed = has_current & _type2_differs(spec, "_c", "_f")
    type1_changed = F.lit(False)
    for column in spec.type1:
        type1_changed |= differs(F.col(column), F.col(f"_f.{column}"))
    closes = ~is_feed & F.col("is_current") & in_feed & type2_changed
    opens = is_feed & (~has_current | type2_changed)
    start = F.when(~F.col("_hist"), F.col(spec.created)).otherwise(run_ts)
    return rows.where(opens | closes | (~is_feed & in_feed & type1_changed)).select(
        spec.surrogate, spec.key,
        *[(F.col(f"_f.{c}") if c in spec.type1 else F.col(c)).alias(c) for c in attrs],
        F.when(is_feed, start).otherwise(F.col("effective_from")).alias("effective_from"),
        F.when(closes, run_ts).otherwise(F.col("effective_to")).alias("effective_to"),
        (is_feed | (F.col("is_current") & ~closes)).alias("is_current"),
        F.col("_run").alias("_replaces"),
    )


def migrate_to_scd2(legacy: DataFrame, spec: DimensionSpec) -> DataFrame:
    """A one-row-per-key dimension made versioned: from its creation date, open, current."""
    return legacy.select(
        spec.surrogate,
        spec.key,
        *spec.attribute_order,
        F.col(spec.created).alias("effective_from"),
        F.lit(None).cast("timestamp_ntz").alias("effective_to"),
        F.lit(True).alias("is_current"),
    )


def in_effect(effective_from: Column, effective_to: Column, at: Column) -> Column:
    """The version valid at ``at``: from <= at < to, an open end meaning forever."""
    return (effective_from <= at) & (effective_to.isNull() | (at < effective_to))


def version_as_of(dim: DataFrame, at: Column) -> DataFrame:
    """Versions in effect at a point in time; one per key in a well-formed dimension."""
    return dim.where(in_effect(F.col("effective_from"), F.col("effective_to"), at))


# Calendar -------------------------------------------------------------------

DATE_SCHEMA = T.StructType(
    [
        T.StructField("date_key", T.IntegerType()),
        T.StructField("full_date", T.DateType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("month_name", T.StringType()),
        T.StructField("quarter", T.IntegerType()),
    ]
)


def date_spine(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """One row per day of [start, end]; raises if start is after end.

    The range is bounded by its arguments (a few thousand days), so one
    generated array is exploded.
    """
    if start > end:
        raise ValueError(f"calendar start {start} is after end {end}")
    return spark.range(1).select(F.explode(F.sequence(F.lit(start), F.lit(end))).alias("full_date"))


def calendar_rows(days: DataFrame) -> DataFrame:
    d = F.col("full_date")
    return days.select(
        F.date_format(d, "yyyyMMdd").cast("int").alias("date_key"),
        d.alias("full_date"),
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.quarter(d).alias("quarter"),
    )


def missing_days(spark: SparkSession, existing: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Days of [start, end] not yet in the calendar (raises if start is after end)."""
    return date_spine(spark, start, end).join(F.broadcast(existing.select("full_date")), "full_date", "left_anti")
