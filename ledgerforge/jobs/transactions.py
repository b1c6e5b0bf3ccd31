"""Jobs of the transaction flow that read the delivery manifest and its lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerforge.operators import redeliveries
from ledgerforge.operators import transactions as tx
from ledgerforge.session import work_root
from ledgerforge.sources import landing
from ledgerforge.sources.tables import read_table


def bronze_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze rows implied by the manifest: lines of taken files in loadable batches."""
    return landing.bronze_rows(read_table(spark, tables_dir, "landing_files"), read_table(spark, tables_dir, "raw_transactions"))


def silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tx.silver_transform(bronze_rows(spark, tables_dir))


def csv_header_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing.csv_header_check(read_table(spark, tables_dir, "landing_files"))


def batch_file_selection(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing.batch_file_selection(read_table(spark, tables_dir, "landing_files"))


def bronze_batch_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing.bronze_batch_inventory(bronze_rows(spark, tables_dir))


def silver_transform(spark: SparkSession, tables_dir: str) -> DataFrame:
    return silver(spark, tables_dir)


def silver_accepted(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tx.split_accepted_rejected(silver(spark, tables_dir))[0]


def silver_rejected(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tx.split_accepted_rejected(silver(spark, tables_dir))[1]


def rejection_reason_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tx.rejection_reason_summary(silver_rejected(spark, tables_dir))


def validation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tx.validation_report(silver(spark, tables_dir))


def duplicate_transaction_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tx.duplicate_transaction_ids(bronze_rows(spark, tables_dir))


def redelivered_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files whose every line another file holds too, so that their transactions count twice or are rejected."""
    path = work_root(spark, "file-contents")
    redeliveries.file_contents(bronze_rows(spark, tables_dir)).write.parquet(path)
    return redeliveries.contained_files(spark.read.parquet(path))


def silver_batch_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-batch Silver load into a fresh Silver root; returns the reconciliation rows."""
    from ledgerforge.plans.silver_batches import silver_batch_load as load

    return load(spark, bronze_rows(spark, tables_dir), work_root(spark, "silver"))


def silver_revalidation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load all batches, apply the account and currency rules to what is stored, and report what each batch loses."""
    from ledgerforge.plans.revalidation import RevalidatedSilver, revalidation_losses
    from ledgerforge.plans.silver_batches import silver_batch_load as load

    root = work_root(spark, "silver")
    load(spark, bronze_rows(spark, tables_dir), root)
    revalidated = RevalidatedSilver(spark, root)
    revalidated.run(read_table(spark, tables_dir, "accounts"))
    return revalidation_losses(revalidated.read())
