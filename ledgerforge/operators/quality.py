"""Table constraints as data-quality jobs.

A database enforces keys, references, NOT NULL and lengths on every write;
on Parquet snapshots each constraint is a query returning its violations,
empty when the data is clean.  A pipeline runs them on a run's written data
before publishing it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def check_unique_key(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Key values held by more than one row, with the row count and distinct full rows."""
    return (
        df.groupBy(*key)
        .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct(F.struct(*df.columns)).alias("n_distinct"))
        .where(F.col("n_rows") > 1)
    )


def check_single_current(dim: DataFrame, key: str) -> DataFrame:
    """Business keys with more than one current version."""
    return dim.where("is_current").groupBy(key).agg(F.count(F.lit(1)).alias("n_current")).where("n_current > 1")


def check_foreign_key(child: DataFrame, parent: DataFrame, child_column: str, parent_column: str) -> DataFrame:
    """Child rows whose non-NULL reference has no parent row."""
    parents = parent.select(F.col(parent_column).alias("_parent"))
    return child.where(F.col(child_column).isNotNull()).join(
        parents, F.col(child_column) == F.col("_parent"), "left_anti"
    )


def check_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per required column with its NULL count (zeros included), from a single aggregation."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    stacked = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("n_null")) for c in columns])
    )
    return counts.select(stacked.alias("_s")).select("_s.column_name", "_s.n_null")


def check_max_length(df: DataFrame, id_column: str, limits: Mapping[str, int]) -> DataFrame:
    """One row per row and column longer than its limit, in characters; NULLs never violate."""
    checks = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), F.char_length(F.col(c)).alias("length"), F.lit(n).alias("_limit"))
            for c, n in limits.items()
        ]
    )
    return (
        df.select(F.col(id_column).alias("row_id"), F.explode(checks).alias("_c"))
        .where(F.col("_c.length") > F.col("_c._limit"))
        .select("row_id", "_c.column_name", F.col("_c.length").cast("int").alias("length"))
    )


def check_decimal_range(df: DataFrame, id_column: str, column: str, declared: str) -> DataFrame:
    """Values of a decimal column that don't fit the declared decimal type, as text."""
    value = F.col(column)
    return df.where(value.isNotNull() & value.try_cast(declared).isNull()).select(
        F.col(id_column).alias("row_id"), F.lit(column).alias("column_name"), value.cast("string").alias("value")
    )


def check_allowed_values(df: DataFrame, id_column: str, column: str, allowed: Sequence[str]) -> DataFrame:
    """Values other than the allowed ones; NULL isn't allowed."""
    value = F.col(column)
    return df.where(value.isNull() | ~value.isin(*allowed)).select(
        F.col(id_column).alias("row_id"), F.lit(column).alias("column_name"), value.alias("value")
    )


def check_version_overlap(dim: DataFrame, key: str, surrogate: str) -> DataFrame:
    """Pairs of distinct versions of a key whose [from, to) intervals intersect.

    A self-join on the business key with the overlap condition: versions of
    one key are bounded by the number of runs (at most one new version per
    run), so the join never grows with the data.  A pair is listed once, the
    earlier start first (surrogate order breaks ties).
    """
    a = dim.select(
        F.col(key).alias("_k"), F.col(surrogate).alias("_sa"), F.col("effective_from").alias("from_a"),
        F.col("effective_to").alias("_to_a"),
    )
    b = dim.select(
        F.col(key).alias(key), F.col(surrogate).alias("_sb"), F.col("effective_from").alias("from_b"),
        F.col("effective_to").alias("_to_b"),
    )
    ordered = (F.col("from_a") < F.col("from_b")) | ((F.col("from_a") == F.col("from_b")) & (F.col("_sa") < F.col("_sb")))
    intersects = (F.col("_to_b").isNull() | (F.col("from_a") < F.col("_to_b"))) & (
        F.col("_to_a").isNull() | (F.col("from_b") < F.col("_to_a"))
    )
    return b.join(a, (F.col(key) == F.col("_k")) & ordered & intersects, "inner").select(key, "from_a", "from_b")


def with_defaults(df: DataFrame, defaults: Mapping[str, F.Column]) -> DataFrame:
    """Add each defaulted column that the frame does not carry; an explicit NULL is kept.

    The column defaults a table declares (load timestamps, a current flag of
    true, a 'Running' status) apply to omitted columns only, as on an insert
    that leaves them out.
    """
    missing = {name: value for name, value in defaults.items() if name not in df.columns}
    return df.withColumns(missing) if missing else df
