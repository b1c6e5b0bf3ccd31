"""Source state from full-then-incremental extracts.

Each source table is a series of extracts marked by ``extract_date``: the
first holds every row known then, later ones only new or re-sent rows.  The
state at extract E holds, per id, the row of its latest extract on or before
E.  Nothing is ever deleted.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def extract_dates(*tables: DataFrame) -> list[dt.date]:
    """Distinct extract dates of the given tables, ascending (one small aggregate)."""
    dates: set[dt.date] = set()
    for table in tables:
        dates.update(row[0] for row in table.select("extract_date").distinct().collect())
    return sorted(d for d in dates if d is not None)


def state_as_of(
    extracts: DataFrame, key: str, as_of: dt.date, columns: Sequence[str] | None = None
) -> DataFrame:
    """Per id, the row of its latest extract on or before ``as_of``, with ``last_extract``.

    Within an extract an id is expected once (or as exact copies); if a feed
    ever repeats an id with different values, the largest values are taken, so
    reruns agree.  Rows are sorted only once they are dealt out by id: sorting
    in the tasks that read the extracts as well, as an aggregation of whole
    rows or a ranking does, takes memory for all that such a task reads.  The
    extract filter is pushed into the Parquet scan.
    """
    columns = [c for c in (columns or extracts.columns) if c not in (key, "extract_date")]
    latest_first = Window.partitionBy(key).orderBy(*[F.col(c).desc() for c in ("extract_date", *columns)])
    rows = extracts.where(F.col("extract_date") <= F.lit(as_of)).select(key, *columns, "extract_date")
    latest = rows.withColumn("_later", F.lag(F.lit(True)).over(latest_first)).where(F.col("_later").isNull())
    return latest.select(key, *columns, F.col("extract_date").alias("last_extract"))
