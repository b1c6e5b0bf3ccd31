"""Surrogate keys without a single-partition sort.

New rows get consecutive integers above the current maximum.  Rows are
hashed into buckets by their natural key, a ``row_number`` runs inside each
bucket, and each bucket is offset by the running total of the bucket sizes
before it.  The number of buckets grows with the rows.  Only the bucket sizes
reach the driver, and the result depends on the data alone, not on
partitioning, so a rerun assigns the same keys.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ROWS_OF_BUCKET = 500_000


def assign_surrogate_keys(
    df: DataFrame, key_column: str, natural_key: Sequence[str], start_after: int, buckets: int | None = None
) -> DataFrame:
    """Add ``key_column`` = start_after + 1 .. start_after + n, ordered within hash buckets.

    Unless the number of buckets is given, ``df`` is counted to choose it; with
    more than one, ``df`` is read twice.  Cache or write it if it is costly.
    """
    buckets = buckets or buckets_for(df.count())
    df = df.withColumn("_bucket", F.pmod(F.xxhash64(*natural_key), F.lit(buckets)))
    within = F.row_number().over(Window.partitionBy("_bucket").orderBy(*natural_key))
    numbered = df.withColumn("_within", within)
    if buckets == 1:
        return numbered.withColumn(key_column, F.lit(start_after).cast("bigint") + F.col("_within")).drop("_bucket", "_within")
    sizes = sorted(map(tuple, df.groupBy("_bucket").count().collect()))
    offsets = accumulate((size for _, size in sizes), initial=start_after)
    known = df.sparkSession.createDataFrame(
        [(bucket, offset) for (bucket, _), offset in zip(sizes, offsets)], "_bucket bigint, _offset bigint"
    )
    keyed = numbered.join(F.broadcast(known), "_bucket").withColumn(key_column, F.col("_offset") + F.col("_within"))
    return keyed.drop("_bucket", "_within", "_offset")


def buckets_for(rows: int) -> int:
    return rows // ROWS_OF_BUCKET + 1
