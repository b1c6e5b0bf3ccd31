"""Append-only run logs.

A run writes a 'Running' event before any work and a final 'Success' or
'Failed' event after it; events are never updated in place.  Each event is
its own small Parquet file, so a failed run's event survives whatever the
run left behind, and the latest state of a run is derived by reading.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerforge.sources.paths import exists
from ledgerforge.schemas import RUN_FAILED, RUN_RUNNING, RUN_SUCCESS

EVENT_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType(), False),
        T.StructField("run_ts", T.TimestampNTZType()),
        T.StructField("status", T.StringType(), False),
        T.StructField("event_time", T.TimestampType(), False),
        T.StructField("error_message", T.StringType()),
        T.StructField("snapshots", T.MapType(T.StringType(), T.LongType())),
        T.StructField("counts", T.MapType(T.StringType(), T.LongType())),
        T.StructField("details", T.MapType(T.StringType(), T.StringType())),
    ]
)


class RunLog:
    """Status events of one job family under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def events(self) -> DataFrame:
        if not exists(self.path):
            return self.spark.createDataFrame([], EVENT_SCHEMA)
        return self.spark.read.schema(EVENT_SCHEMA).parquet(self.path)

    def next_run_id(self) -> int:
        value = self.events().agg(F.max("run_id")).first()[0]
        return int(value or 0) + 1

    def append(
        self,
        run_id: int,
        status: str,
        run_ts: dt.datetime | None = None,
        error_message: str | None = None,
        snapshots: Mapping[str, int] | None = None,
        counts: Mapping[str, int] | None = None,
        details: Mapping[str, str] | None = None,
    ) -> None:
        """Write one event as its own file."""
        row = (
            run_id, run_ts, status, dt.datetime.now(dt.timezone.utc), error_message,
            dict(snapshots or {}), dict(counts or {}), dict(details or {}),
        )
        self.spark.createDataFrame([row], EVENT_SCHEMA).coalesce(1).write.mode("append").parquet(self.path)

    def append_many(self, events: list[dict]) -> None:
        """Write several events (dicts with the event fields) as one file."""
        if not events:
            return
        now = dt.datetime.now(dt.timezone.utc)
        rows = []
        for e in events:
            rows.append(
                (
                    e["run_id"], e.get("run_ts"), e["status"], now, e.get("error_message"),
                    dict(e.get("snapshots") or {}), dict(e.get("counts") or {}), dict(e.get("details") or {}),
                )
            )
        self.spark.createDataFrame(rows, EVENT_SCHEMA).coalesce(1).write.mode("append").parquet(self.path)

    def start(self, run_id: int, run_ts: dt.datetime | None = None, details: Mapping[str, str] | None = None) -> None:
        self.append(run_id, RUN_RUNNING, run_ts=run_ts, details=details)

    def succeed(self, run_id: int, run_ts=None, snapshots=None, counts=None, details=None) -> None:
        self.append(run_id, RUN_SUCCESS, run_ts=run_ts, snapshots=snapshots, counts=counts, details=details)

    def fail(self, run_id: int, error: str, run_ts=None, snapshots=None, counts=None, details=None) -> None:
        self.append(run_id, RUN_FAILED, run_ts=run_ts, error_message=error, snapshots=snapshots, counts=counts, details=details)

    def next_run_and_published(self) -> tuple[int, dict | None]:
        """The next run id and the latest successful run's event (or None), in one small job."""
        success = F.col("status") == RUN_SUCCESS
        latest = F.when(success, F.col("run_id"))
        row = self.events().agg(
            F.max("run_id").alias("last"),
            F.max_by(F.struct("run_id", "run_ts", "snapshots", "counts", "details"), latest).alias("published"),
        ).first()
        published = row["published"].asDict(recursive=True) if row["published"] is not None else None
        if published is not None and published["run_id"] is None:
            published = None
        return int(row["last"] or 0) + 1, published

    def latest_success(self, where=None) -> dict | None:
        """The newest successful run's event as a dict (one row reaches the driver)."""
        events = self.events().where(F.col("status") == RUN_SUCCESS)
        if where is not None:
            events = events.where(where)
        row = events.orderBy(F.col("run_id").desc()).limit(1).collect()
        return row[0].asDict(recursive=True) if row else None


def run_status(events: DataFrame) -> DataFrame:
    """Latest state of every run: final status, start and end times, error text.

    The state is the status of the run's latest event; a final event wins
    over 'Running' at the same instant.  One aggregation by run id.
    """
    final = F.col("status").isin(RUN_SUCCESS, RUN_FAILED)
    order = F.struct(F.col("event_time"), final.cast("int"))
    return events.groupBy("run_id").agg(
        F.max_by(F.col("run_ts"), order).alias("run_ts"),
        F.max_by(F.col("status"), order).alias("status"),
        F.min(F.when(F.col("status") == RUN_RUNNING, F.col("event_time"))).alias("started_at"),
        F.max_by(F.when(final, F.col("event_time")), order).alias("ended_at"),
        F.max_by(F.when(final, F.col("error_message")), order).alias("error_message"),
    )
