"""Running totals over ordered groups of any size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerforge.session import work_root


def running_totals(rows: DataFrame, group: Sequence[str], order: Sequence[str], totals: Mapping[str, Column]) -> DataFrame:
    """Add each of ``totals`` summed up over a row's group, from its first row in ``order`` to the row itself.

    Rows are cut into ranges by group and order, so a group with a third of all
    rows is added up by many tasks.  A range continues one group of earlier
    ranges at most, so what is carried into the ranges has no more rows than
    there are ranges.  NULL values add nothing, NULL groups are one group, and
    rows that tie in ``order`` are added one by one, in any order.  Columns of
    ``rows`` that are named like a total are replaced.
    """
    spark, path = rows.sparkSession, work_root(rows.sparkSession, "ranges")
    valued = rows.withColumns({f"_{name}": F.coalesce(value, F.lit(0)) for name, value in totals.items()})
    valued.repartitionByRange(*group, *order).withColumn("_range", F.spark_partition_id()).write.parquet(path)
    stored = spark.read.parquet(path)

    ranges = Window.partitionBy(*group).orderBy("_range")
    sums = stored.groupBy("_range", *group).agg(*[F.sum(f"_{name}").alias(f"_{name}") for name in totals])
    carried = sums.select(
        F.col("_range").alias("_into"), *[F.col(name).alias(f"_of_{name}") for name in group],
        *[F.sum(f"_{name}").over(ranges.rowsBetween(Window.unboundedPreceding, -1)).alias(f"_carried_{name}") for name in totals],
        F.row_number().over(ranges).alias("_place"),
    ).where("_place > 1").drop("_place")

    so_far = Window.partitionBy("_range", *group).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    within = stored.withColumns({f"_{name}": F.sum(f"_{name}").over(so_far) for name in totals})
    same = reduce(and_, [F.col(name).eqNullSafe(F.col(f"_of_{name}")) for name in group], F.col("_range") == F.col("_into"))
    return within.join(F.broadcast(carried), same, "left").select(
        *[name for name in rows.columns if name not in totals],
        *[(F.col(f"_{name}") + F.coalesce(f"_carried_{name}", F.lit(0))).alias(name) for name in totals],
    )
