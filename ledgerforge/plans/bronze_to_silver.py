"""One logged job per batch from delivered files to published Silver outputs.

For each batch day, in date order, a run id is logged as 'Running' before any
work.  The batches are ingested into Bronze together (each keeps its own
acceptance rules and folder), then validated into run-scoped Silver folders,
and each batch ends with one 'Success' or 'Failed' event: 'BAD_FILE' when the
ingest refused it, 'COUNT_MISMATCH' when counts did not reconcile.  Readers
follow the latest 'Success' event per batch (see
:func:`ledgerforge.plans.silver_batches.read_published_side`), so a failed
batch publishes nothing and keeps its earlier output.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerforge.plans.runlog import RunLog
from ledgerforge.plans.silver_batches import publish_silver_batches
from ledgerforge.schemas import RUN_FAILED, RUN_RUNNING, RUN_SUCCESS
from ledgerforge.sources.csv_ingest import CountMismatch, ingest_batches, read_bronze


def run_bronze_to_silver(
    spark: SparkSession, landing_root: str, bronze_root: str, silver_root: str, batch_dates: Iterable[dt.date],
    path_prefix: str | None = None,
) -> RunLog:
    log = RunLog(spark, os.path.join(silver_root, "_run_log"))
    first = log.next_run_id()
    days = sorted(set(batch_dates))
    runs = [(first + i, d) for i, d in enumerate(days)]
    log.append_many([{"run_id": r, "status": RUN_RUNNING, "details": {"batch_date": d.isoformat()}} for r, d in runs])

    def fail(open_runs: list[tuple[int, dt.date]], code: str, error: Exception) -> None:
        details = {r: {"batch_date": d.isoformat(), "error_code": code} for r, d in open_runs}
        log.append_many(
            [{"run_id": r, "status": RUN_FAILED, "error_message": str(error), "details": details[r]} for r, _ in open_runs]
        )

    try:
        report = ingest_batches(spark, landing_root, bronze_root, days, path_prefix=path_prefix)
    except CountMismatch as mismatch:
        report = mismatch.report  # the other batches are loaded
    except Exception as error:
        fail(runs, "INGEST_ERROR", error)
        raise
    failed = {b.batch_date: b for b in report.failed}
    log.append_many(
        [
            {
                "run_id": r, "status": RUN_FAILED, "error_message": failed[d].reason,
                "details": {"batch_date": d.isoformat(), "error_code": failed[d].reason if failed[d].reason == "COUNT_MISMATCH" else "BAD_FILE"},
            }
            for r, d in runs
            if d in failed
        ]
    )
    loaded = [(r, d) for r, d in runs if d not in failed]
    if loaded:
        try:
            publish_silver_batches(spark, read_bronze(spark, bronze_root), silver_root, loaded, log)
        except Exception as error:
            ended = {r["run_id"] for r in log.events().where(F.col("status") != RUN_RUNNING).select("run_id").collect()}
            fail([(r, d) for r, d in loaded if r not in ended], "SILVER_ERROR", error)
            raise
    return log


def batch_run_status(log: RunLog) -> DataFrame:
    """One row per batch run: final status, error code, counts, start and end times."""
    events = log.events()
    final = F.col("status").isin(RUN_SUCCESS, RUN_FAILED)
    per_run = events.groupBy("run_id").agg(
        F.max(F.col("details")["batch_date"]).cast("date").alias("batch_date"),
        F.max_by("status", F.struct("event_time", final.cast("int"))).alias("status"),
        F.max(F.when(final, F.col("details")["error_code"])).alias("error_code"),
        F.max(F.when(F.col("status") == RUN_SUCCESS, F.col("counts")["input"])).alias("input_count"),
        F.max(F.when(F.col("status") == RUN_SUCCESS, F.col("counts")["accepted"])).alias("accepted_count"),
        F.max(F.when(F.col("status") == RUN_SUCCESS, F.col("counts")["rejected"])).alias("rejected_count"),
        F.min(F.when(F.col("status") == RUN_RUNNING, F.col("event_time"))).alias("started_at"),
        F.max(F.when(final, F.col("event_time"))).alias("ended_at"),
    )
    return per_run.select(
        "batch_date", "status", "error_code", "input_count", "accepted_count", "rejected_count", "started_at", "ended_at"
    )
