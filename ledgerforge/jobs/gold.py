"""Gold reports, planned controls and approximate monitors over Bronze and Silver."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerforge.jobs.transactions import bronze_rows, silver, silver_accepted
from ledgerforge.operators import gold, sketches
from ledgerforge.plans.gold_tables import TABLES, GoldTables
from ledgerforge.schemas import RUN_SUCCESS
from ledgerforge.session import work_root
from ledgerforge.sources.tables import read_table


def daily_transaction_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gold.daily_transaction_summary(silver_accepted(spark, tables_dir))


def account_balances(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gold.account_balances(silver_accepted(spark, tables_dir))


def account_statements(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gold.account_statements(silver_accepted(spark, tables_dir))


def exception_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gold.exception_report(silver(spark, tables_dir))


def monthly_account_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gold.monthly_account_change(silver_accepted(spark, tables_dir))


def control_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gold.control_totals(silver(spark, tables_dir))


def cross_batch_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gold.cross_batch_duplicates(silver(spark, tables_dir))


def unique_transaction_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One accepted row per transaction id; later repeats are written beside the rows kept."""
    accepted, root = silver_accepted(spark, tables_dir), work_root(spark, "transaction-history")
    gold.unique_transactions(accepted).write.parquet(f"{root}/kept")
    kept = spark.read.parquet(f"{root}/kept")
    gold.later_repeats(accepted, kept).write.parquet(f"{root}/set_aside")
    return kept


def account_reference_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gold.account_reference_check(silver_accepted(spark, tables_dir), read_table(spark, tables_dir, "accounts"))


def currency_exceptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gold.currency_exceptions(silver_accepted(spark, tables_dir))


def sign_by_type_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gold.sign_by_type_check(silver(spark, tables_dir))


def approx_distinct_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.approx_distinct_accounts(bronze_rows(spark, tables_dir))


def approx_amount_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.approx_amount_quantiles(silver_accepted(spark, tables_dir))


def approx_top_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.approx_top_accounts(bronze_rows(spark, tables_dir))


def file_rejection_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gold.file_rejection_rates(silver(spark, tables_dir))


def gold_publish_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the four Gold tables month by month as batches arrive, then once more with the first month repeated.

    One row per run, from the run log.  The repeated batches replace their own
    earlier contribution, so the last two runs publish the same tables.
    """
    root = work_root(spark, "gold")
    rows = silver(spark, tables_dir).withColumn("batch_month", F.trunc("batch_date", "month"))
    rows.hint("rebalance", "batch_month").write.partitionBy("batch_month").parquet(f"{root}/silver")
    arrived = spark.read.schema(rows.schema).parquet(f"{root}/silver")
    months = sorted(row["batch_month"] for row in arrived.select("batch_month").distinct().collect())
    tables = GoldTables(spark, f"{root}/tables")
    for month in months + months[:1]:
        tables.take(arrived.where(F.col("batch_month") == month), {"batch_month": month.isoformat()})
    counts = {"n_batches": "batches"} | dict(zip(["n_days", "n_accounts", "n_exceptions", "n_account_months"], TABLES))
    return tables.log.events().where(F.col("status") == RUN_SUCCESS).select(
        F.col("run_id").cast("int").alias("run_no"),
        F.col("details")["batch_month"].cast("date").alias("batch_month"),
        *[F.col("counts")[counted].alias(name) for name, counted in counts.items()],
        F.col("details")["balance_total"].cast(gold.MONEY).alias("balance_total"),
    )
