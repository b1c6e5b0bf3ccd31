"""Gold tables brought up to date as Silver batches arrive, and published together.

A run reduces each batch it is given to totals per account, day and type, which
can be added up.  A log event names the run that holds each batch's totals, so a
batch given again replaces its earlier contribution.  The four tables are worked
out from the totals, not from transactions, and written to folders of the run.
Readers follow the latest 'Success' event: they see all tables of a run or none,
and a failed run's folders are never read.
"""

from __future__ import annotations

import json
import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerforge.operators.gold import MONEY, monthly_account_change, signed_amount
from ledgerforge.plans.runlog import RunLog
from ledgerforge.schemas import REJECTION_CODES


def batch_totals(silver: DataFrame) -> DataFrame:
    """Rows and amounts of each batch by account, and of accepted rows by day and type too; rejected rows by reason."""
    accepted = F.col("is_valid_record").eqNullSafe(True)
    return silver.groupBy(
        "batch_date",
        "account_id",
        accepted.alias("accepted"),
        F.when(accepted, F.col("created_date")).alias("created_date"),
        F.when(accepted, F.col("transaction_type")).alias("transaction_type"),
    ).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(F.when(accepted, F.col("amount"))).cast(MONEY).alias("amount"),
        *[F.count_if(F.array_contains("rejection_reasons", code)).alias(code) for code in REJECTION_CODES],
    )


def _daily_summary(totals: DataFrame) -> DataFrame:
    of_type = {name: F.col("transaction_type") == name for name in ("Deposit", "Withdrawal")}
    return totals.where("accepted").groupBy("created_date").agg(
        F.sum("n_rows").alias("n_transactions"),
        *[F.sum(F.when(rows, F.col("n_rows")).otherwise(0)).alias(f"n_{name.lower()}s") for name, rows in of_type.items()],
        *[
            F.sum(F.when(rows, F.col("amount")).otherwise(0)).cast(MONEY).alias(f"{name.lower()}_total")
            for name, rows in of_type.items()
        ],
        F.sum(signed_amount()).cast(MONEY).alias("net_flow"),
    )


def _account_balances(totals: DataFrame) -> DataFrame:
    return totals.where("accepted").groupBy("account_id").agg(
        F.sum(signed_amount()).cast(MONEY).alias("balance"),
        F.sum("n_rows").alias("n_transactions"),
        F.min("created_date").alias("first_date"),
        F.max("created_date").alias("last_date"),
    )


def _exception_report(totals: DataFrame) -> DataFrame:
    counted = totals.groupBy("account_id").agg(
        F.sum("n_rows").alias("n_total"),
        F.sum(F.when(F.col("accepted"), 0).otherwise(F.col("n_rows"))).alias("n_rejected"),
        *[F.sum(code).alias(code) for code in REJECTION_CODES],
    )
    most = F.greatest(*REJECTION_CODES)
    return counted.where("n_rejected > 0").select(
        "account_id",
        "n_total",
        "n_rejected",
        (F.col("n_rejected") / F.col("n_total")).cast("double").alias("rejection_rate"),
        F.coalesce(*[F.when(F.col(code) == most, F.lit(code)) for code in REJECTION_CODES]).alias("top_reason"),
    )


TABLES = {
    "daily_transaction_summary": _daily_summary,
    "account_balances": _account_balances,
    "exception_report": _exception_report,
    "monthly_account_change": lambda totals: monthly_account_change(totals.where("accepted")),
}


class GoldTables:
    """The four Gold tables below ``root``, with the log of the runs that published them."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.log = RunLog(spark, os.path.join(root, "_run_log"))

    def _folder(self, table: str, run_id: int) -> str:
        return os.path.join(self.root, table, f"run_id={run_id}")

    def read(self, table: str) -> DataFrame:
        """One of ``TABLES`` as the latest successful run published it."""
        published = self.log.latest_success()
        if published is None:
            raise LookupError("no run has published the Gold tables yet")
        return self.spark.read.parquet(self._folder(table, published["run_id"]))

    def take(self, silver: DataFrame, details: Mapping[str, str] | None = None) -> int:
        """Take in whole Silver batches and publish the tables anew; returns the run's id.

        Batches not in ``silver`` keep their contribution.  An error is logged
        with the run and raised; the tables published before stay as they are.
        """
        run_id, published = self.log.next_run_and_published()
        self.log.start(run_id, details=details)
        try:
            totals = batch_totals(silver)
            totals.hint("rebalance", "batch_date").write.partitionBy("batch_date").parquet(self._folder("batch_totals", run_id))
            new = self._totals(totals.schema, {run_id}).select("batch_date").distinct().collect()
            holders = {**(published["snapshots"] if published else {}), **{str(row["batch_date"]): run_id for row in new}}
            # Only folders of the batches' current runs are read: the lookup is a filter on partition columns.
            holder = F.from_json(F.lit(json.dumps(holders)), "map<string,bigint>")[F.col("batch_date").cast("string")]
            current = self._totals(totals.schema, {run_id, *holders.values()}).where(F.col("run_id") == holder)
            for table, made_from in TABLES.items():
                made_from(current).write.parquet(self._folder(table, run_id))
            counts = {table: self.spark.read.parquet(self._folder(table, run_id)).count() for table in TABLES}
            balance = self.spark.read.parquet(self._folder("account_balances", run_id)).agg(F.sum("balance").cast(MONEY)).first()[0]
            self.log.succeed(
                run_id, snapshots=holders, counts={"batches": len(new), **counts},
                details={**(details or {}), "balance_total": str(balance or "0.00")},
            )
        except Exception as error:
            self.log.fail(run_id, str(error), details=details)
            raise
        return run_id

    def _totals(self, schema: T.StructType, runs: set[int]) -> DataFrame:
        folders = [self._folder("batch_totals", run) for run in sorted(runs)]
        reader = self.spark.read.schema(T.StructType([*schema, T.StructField("run_id", T.LongType())]))
        return reader.option("basePath", os.path.join(self.root, "batch_totals")).parquet(*folders)
