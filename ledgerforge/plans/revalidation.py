"""Applying further rules to Silver batches that are already stored.

A revalidation reads both sides of every batch below a Silver root and writes
them again, in one go, below ``revalidated/run_id=N``.  Readers follow the run
log, so all batches change over to the new rules together or not at all.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerforge.functions.rules import Rule, all_valid, reasons_array
from ledgerforge.operators.gold import MONEY, normalize_currency, zero_money
from ledgerforge.plans.runlog import RunLog
from ledgerforge.plans.silver_batches import ACCEPTED, REJECTED
from ledgerforge.schemas import SILVER_COLUMNS

INVALID_ACCOUNT, INVALID_CURRENCY = "INVALID_ACCOUNT", "INVALID_CURRENCY"


def with_reference_rules(silver: DataFrame, accounts: DataFrame, currencies: Sequence[str] = ("JMD",)) -> DataFrame:
    """Silver rows under two more rules: a known account and a supported currency.

    Their codes follow those that a row has already.  Adds
    ``normalized_currency`` and ``accepted_before``, whether the row passed
    without the two rules; ``is_valid_record`` takes them in.
    """
    known = accounts.select(F.col("account_id").alias("_known")).where("_known != ''").distinct()
    currency = F.col("normalized_currency")
    rules = [
        Rule("account", F.col("_known").isNull(), INVALID_ACCOUNT),
        Rule("currency", currency.isNull() | ~F.coalesce(currency.isin(*currencies), F.lit(False)), INVALID_CURRENCY),
    ]
    rows = silver.join(known, F.col("account_id") == F.col("_known"), "left")
    rows = rows.withColumns(
        {"normalized_currency": normalize_currency(F.col("currency")), "accepted_before": F.col("is_valid_record").eqNullSafe(True)}
    )
    return rows.withColumns(
        {
            "is_valid_record": all_valid([F.col("accepted_before"), *[~rule.failed for rule in rules]]),
            "rejection_reasons": F.concat("rejection_reasons", reasons_array(rules)),
        }
    ).drop("_known")


class RevalidatedSilver:
    """The batches below ``silver_root`` under the further rules, as the last successful run published them."""

    def __init__(self, spark: SparkSession, silver_root: str):
        self.spark, self.root = spark, silver_root
        self.log = RunLog(spark, os.path.join(silver_root, "revalidated", "_run_log"))

    def run(self, accounts: DataFrame, currencies: Sequence[str] = ("JMD",)) -> int:
        """Write every stored batch anew and publish all of them; returns the run's id."""
        run_id = self.log.next_run_id()
        self.log.start(run_id)
        folder = os.path.join(self.root, "revalidated", f"run_id={run_id}")
        try:
            stored = self.spark.read.parquet(*[os.path.join(self.root, "BatchDate=*", side) for side in (ACCEPTED, REJECTED)])
            rows = with_reference_rules(stored.select(*SILVER_COLUMNS), accounts, currencies)
            side = F.when(F.col("is_valid_record"), ACCEPTED).otherwise(REJECTED)
            rows = rows.withColumns({"BatchDate": F.col("batch_date"), "side": side})
            rows.hint("rebalance", "BatchDate", "side").write.partitionBy("BatchDate", "side").parquet(folder)
            self.log.succeed(run_id, details={"folder": folder})
        except Exception as error:
            self.log.fail(run_id, f"{type(error).__name__}: {error}")
            raise
        return run_id

    def read(self, side: str | None = None) -> DataFrame:
        """Accepted or rejected rows, or both, of all batches that the last successful run found."""
        published = self.log.latest_success()
        if published is None:
            raise LookupError(f"no revalidation of {self.root} has succeeded")
        rows = self.spark.read.parquet(published["details"]["folder"])
        return (rows if side is None else rows.where(F.col("side") == side)).drop("BatchDate", "side")


def revalidation_losses(rows: DataFrame) -> DataFrame:
    """What each batch loses to the further rules, in rows and in amounts."""
    moved = F.col("accepted_before") & ~F.col("is_valid_record")
    return rows.groupBy("batch_date").agg(
        F.count("*").alias("n_rows"),
        F.count_if("accepted_before").alias("accepted_before"),
        F.count_if("is_valid_record").alias("accepted_after"),
        F.count_if(F.array_contains("rejection_reasons", INVALID_ACCOUNT)).alias("n_invalid_account"),
        F.count_if(F.array_contains("rejection_reasons", INVALID_CURRENCY)).alias("n_invalid_currency"),
        F.coalesce(F.sum(F.when(moved, F.col("amount"))).cast(MONEY), zero_money()).alias("moved_amount"),
    )
