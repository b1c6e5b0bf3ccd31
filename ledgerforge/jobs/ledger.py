"""Jobs of the account analytics over the typed ledger and the account master."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from ledgerforge.jobs.transactions import silver_accepted
from ledgerforge.operators import accounts as acc
from ledgerforge.sources.tables import read_table

# Corrections applied by the amount_correction job: transaction id -> corrected amount.
DEFAULT_CORRECTIONS = {
    "PT00000000001": Decimal("300.00"),
    "PT00000000002": None,
    "PT99999999999": Decimal("1.00"),
}


def _ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "posted_transactions")


def _accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "accounts")


def filter_by_sign(spark: SparkSession, tables_dir: str) -> DataFrame:
    return acc.filter_by_sign(_ledger(spark, tables_dir))


def amount_correction(spark: SparkSession, tables_dir: str) -> DataFrame:
    return acc.amount_correction(_ledger(spark, tables_dir), DEFAULT_CORRECTIONS)


def fee_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    return acc.fee_projection(_ledger(spark, tables_dir))


def account_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return acc.account_totals(_ledger(spark, tables_dir))


def high_value_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return acc.high_value_accounts(acc.account_totals(_ledger(spark, tables_dir)))


def positive_account_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return acc.positive_account_totals(_ledger(spark, tables_dir))


def customer_account_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return acc.customer_account_totals(_ledger(spark, tables_dir), _accounts(spark, tables_dir))


def orphan_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return acc.orphan_transactions(_ledger(spark, tables_dir), _accounts(spark, tables_dir))


def known_account_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return acc.known_account_transactions(_ledger(spark, tables_dir), _accounts(spark, tables_dir))


def ledger_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    return acc.ledger_append(_ledger(spark, tables_dir), silver_accepted(spark, tables_dir))


def account_summary_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return acc.account_summary_report(_ledger(spark, tables_dir), _accounts(spark, tables_dir))
