"""Per-batch Silver loads: write accepted and rejected sets, reconcile, recover.

Silver is computed once for all requested batches (duplicate counts are per
batch, so this equals batch-by-batch validation) and written to a work table
partitioned by batch, which cuts the lineage.  Each batch is then published
by its own pair of overwrites of ``BatchDate=yyyy-mm-dd/accepted`` and
``.../rejected``; the batches' jobs run concurrently from a small thread
pool, and each only reads its own partition of the work table.  Readers
always read one side, never the mixed root.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerforge.functions.parsing import path_of_uri
from ledgerforge.operators import transactions as tx
from ledgerforge.plans.runlog import RunLog
from ledgerforge.schemas import RUN_FAILED, RUN_RUNNING, RUN_SUCCESS, SILVER_COLUMNS
from ledgerforge.session import work_root
from ledgerforge.sources.paths import local_path

ACCEPTED, REJECTED = "accepted", "rejected"
RECONCILIATION_SCHEMA = "batch_date date, input_count bigint, accepted_count bigint, rejected_count bigint, reconciled boolean"


def batch_folder(silver_root: str, batch_date: dt.date) -> str:
    return os.path.join(silver_root, f"BatchDate={batch_date.isoformat()}")


def materialize_silver(spark: SparkSession, bronze: DataFrame, name: str = "silver-stage") -> tuple[DataFrame, dict]:
    """Silver of all given Bronze rows written once, partitioned by batch; with the Bronze rows of each batch."""
    path = work_root(spark, name)
    silver = tx.silver_transform(bronze).withColumn("_batch", F.col("batch_date"))
    # Rebalance by batch: adaptive execution sizes the output partitions, so each batch
    # lands in few files and a large batch is still split across tasks.
    silver.hint("rebalance", "_batch").write.partitionBy("_batch").parquet(path)
    stored = spark.read.parquet(path)
    counts = {r["batch_date"]: r["count"] for r in bronze.groupBy("batch_date").count().collect()}
    return stored, counts


def _write_side(df: DataFrame, path: str) -> None:
    df.select(*SILVER_COLUMNS).write.mode("overwrite").parquet(path)


@dataclass
class BatchOutcome:
    batch_date: dt.date
    input_count: int
    accepted_count: int
    rejected_count: int

    @property
    def reconciled(self) -> bool:
        return self.input_count == self.accepted_count + self.rejected_count


def _write_batch(stored: DataFrame, day: dt.date, folder: str) -> None:
    rows = stored.where(F.col("_batch") == F.lit(day))
    accepted, rejected = tx.split_accepted_rejected(rows)
    _write_side(accepted, os.path.join(folder, ACCEPTED))
    _write_side(rejected, os.path.join(folder, REJECTED))


def _side_counts(spark: SparkSession, folders: dict[dt.date, str]) -> dict[tuple[dt.date, str], int]:
    """Stored rows per batch and side for the given batch folders, in one job."""
    paths = {os.path.join(f, side): (d, side) for d, f in folders.items() for side in (ACCEPTED, REJECTED)}
    if not paths:
        return {}
    found = (
        spark.read.parquet(*paths)
        .groupBy(path_of_uri(F.regexp_replace(F.input_file_name(), r"/[^/]*$", "")).alias("_dir"))
        .count()
        .collect()
    )
    by_dir = {row["_dir"]: row["count"] for row in found}
    return {key: by_dir.get(local_path(path).rstrip("/"), 0) for path, key in paths.items()}


def _outcomes(spark: SparkSession, folders: dict[dt.date, str], inputs: dict[dt.date, int]) -> list[BatchOutcome]:
    counts = _side_counts(spark, folders)
    return [BatchOutcome(d, inputs.get(d, 0), counts[(d, ACCEPTED)], counts[(d, REJECTED)]) for d in sorted(folders)]


def silver_batch_load(
    spark: SparkSession, bronze: DataFrame, silver_root: str, batch_dates: Iterable[dt.date] | None = None,
    parallel_batches: int = 8,
) -> DataFrame:
    """Validate, write both sides per batch and reconcile; raises if any batch does not balance."""
    if batch_dates is not None:
        bronze = bronze.where(F.col("batch_date").isin(*list(batch_dates)))
    stored, counts = materialize_silver(spark, bronze)
    folders = {d: batch_folder(silver_root, d) for d in counts}
    with ThreadPoolExecutor(max_workers=parallel_batches) as pool:
        list(pool.map(lambda d: _write_batch(stored, d, folders[d]), sorted(folders)))
    outcomes = _outcomes(spark, folders, counts)
    result = spark.createDataFrame(
        [(o.batch_date, o.input_count, o.accepted_count, o.rejected_count, o.reconciled) for o in outcomes],
        RECONCILIATION_SCHEMA,
    )
    bad = [o.batch_date for o in outcomes if not o.reconciled]
    if bad:
        raise ValueError(f"count reconciliation failed for batches {bad}")
    return result


# Atomic publication with a run log ----------------------------------------------

def published_folder(silver_root: str, batch_date: dt.date, run_id: int) -> str:
    return os.path.join(batch_folder(silver_root, batch_date), f"run_id={run_id}")


def publish_silver_batches(
    spark: SparkSession, bronze: DataFrame, silver_root: str, batches: Sequence[tuple[int, dt.date]],
    log: RunLog, parallel_batches: int = 8,
) -> list[dict]:
    """Load batches into run-scoped folders and publish each by a 'Success' event.

    ``batches`` pairs each batch with its run id (already logged as
    'Running').  A batch is visible to readers only once its 'Success' event
    names its folder, so accepted and rejected appear together or not at all;
    a rerun gets a new run id and replaces the batch for readers.
    """
    days = [d for _, d in batches]
    stored, counts = materialize_silver(spark, bronze.where(F.col("batch_date").isin(*days)) if days else bronze)
    run_of = dict((d, r) for r, d in batches)
    folders = {d: published_folder(silver_root, d, run_of[d]) for d in days}
    with ThreadPoolExecutor(max_workers=parallel_batches) as pool:
        list(pool.map(lambda d: _write_batch(stored, d, folders[d]), days))
    events = []
    for o in _outcomes(spark, folders, counts):
        run_id = run_of[o.batch_date]
        details = {"batch_date": o.batch_date.isoformat(), "folder": folders[o.batch_date]}
        counts_map = {"input": o.input_count, "accepted": o.accepted_count, "rejected": o.rejected_count}
        if o.reconciled:
            events.append({"run_id": run_id, "status": RUN_SUCCESS, "counts": counts_map, "details": details})
        else:
            details["error_code"] = "COUNT_MISMATCH"
            events.append({"run_id": run_id, "status": RUN_FAILED, "error_message": "COUNT_MISMATCH", "details": details})
    log.append_many(events)
    return events


def read_published_side(spark: SparkSession, log: RunLog, side: str) -> DataFrame:
    """Accepted or rejected rows of every batch's latest successfully published run."""
    events = log.events().where(F.col("status") == RUN_SUCCESS)
    latest = events.groupBy(F.col("details")["batch_date"].alias("b")).agg(F.max_by(F.col("details")["folder"], "run_id").alias("folder"))
    folders = [row["folder"] for row in latest.collect()]
    if not folders:
        return spark.createDataFrame([], _silver_schema(spark))
    return spark.read.parquet(*[os.path.join(f, side) for f in folders]).select(*SILVER_COLUMNS)


def _silver_schema(spark: SparkSession):
    return tx.silver_transform(
        spark.createDataFrame([], "transaction_id string, account_id string, created_date string, amount string, "
                                  "currency string, transaction_type string, source_file string, batch_date date")
    ).schema


# Recovery ---------------------------------------------------------------------------

def _committed_sides(silver_root: str) -> dict[tuple[str, str], bool]:
    """(batch folder name, side) -> whether Spark's commit marker is present (metadata only)."""
    from pyarrow import fs

    from ledgerforge.sources.paths import exists, filesystem

    found: dict[tuple[str, str], bool] = {}
    if not exists(silver_root):
        return found
    fsys, root = filesystem(silver_root)
    for info in fsys.get_file_info(fs.FileSelector(root, recursive=True)):
        parts = info.path[len(root):].strip("/").split("/")
        if len(parts) == 3 and parts[0].startswith("BatchDate=") and parts[2] == "_SUCCESS":
            found[(parts[0], parts[1])] = True
    return found


def _stored_counts(spark: SparkSession, silver_root: str, days: Sequence[dt.date]) -> dict[tuple[dt.date, str], int]:
    """Rows per batch and side, counted in one job over the committed side folders."""
    committed = _committed_sides(silver_root)
    paths = [
        os.path.join(silver_root, f"BatchDate={d.isoformat()}", side)
        for d in days
        for side in (ACCEPTED, REJECTED)
        if committed.get((f"BatchDate={d.isoformat()}", side))
    ]
    if not paths:
        return {}
    rows = (
        spark.read.parquet(*paths)
        .select(F.regexp_extract(F.input_file_name(), r"BatchDate=([0-9-]+)/([a-z]+)/", 0).alias("_where"))
        .groupBy("_where")
        .count()
        .collect()
    )
    counts = {}
    for row in rows:
        folder, side = row["_where"].strip("/").split("/")[:2]
        counts[(dt.date.fromisoformat(folder.split("=", 1)[1]), side)] = row["count"]
    for path in paths:
        side = os.path.basename(path)
        day = dt.date.fromisoformat(os.path.basename(os.path.dirname(path)).split("=", 1)[1])
        counts.setdefault((day, side), 0)
    return counts


def recover_silver_batches(spark: SparkSession, bronze: DataFrame, silver_root: str, parallel_batches: int = 8) -> DataFrame:
    """Find batches whose Silver write only partly completed and reload exactly those.

    A batch is complete when both sides were committed (Spark's ``_SUCCESS``
    marker) and their row counts add up to the Bronze rows of the batch.
    Markers are checked by one listing and counts by one job over all
    committed sides.  Incomplete batches are reloaded by the normal per-batch
    load, which overwrites both sides.  Returns one row per Bronze batch with
    its state before, the action taken and the counts after.
    """
    inputs = {r["batch_date"]: r["count"] for r in bronze.groupBy("batch_date").count().collect()}
    days = sorted(inputs)
    before = _stored_counts(spark, silver_root, days)
    states = {}
    for d in days:
        acc, rej = before.get((d, ACCEPTED)), before.get((d, REJECTED))
        if acc is None and rej is None:
            states[d] = "MISSING"
        elif acc is None:
            states[d] = "MISSING_ACCEPTED"
        elif rej is None:
            states[d] = "MISSING_REJECTED"
        else:
            states[d] = "COMPLETE" if acc + rej == inputs[d] else "COUNT_MISMATCH"
    broken = [d for d in days if states[d] != "COMPLETE"]
    if broken:
        silver_batch_load(spark, bronze, silver_root, broken, parallel_batches)
    after = _stored_counts(spark, silver_root, days)
    rows = []
    for d in days:
        acc, rej = after.get((d, ACCEPTED)), after.get((d, REJECTED))
        ok = acc is not None and rej is not None and acc + rej == inputs[d]
        rows.append((d, states[d], "RELOADED" if d in broken else "NONE", inputs[d], acc, rej, ok))
    return spark.createDataFrame(
        rows,
        "batch_date date, state_before string, action string, input_count bigint, accepted_count bigint, "
        "rejected_count bigint, reconciled boolean",
    )
