"""Jobs whose result SQL states exactly, compared with DuckDB on the small and the odd tables."""

import os

import pytest

from ledgerforge.jobs import ledger, transactions, warehouse
from ledgerforge.jobs.reference_sql import REFERENCE_SQL
from tests.compare import rows_of_duckdb, rows_of_spark

JOBS = {
    "filter_by_sign": ledger.filter_by_sign,
    "amount_correction": ledger.amount_correction,
    "fee_projection": ledger.fee_projection,
    "account_totals": ledger.account_totals,
    "high_value_accounts": ledger.high_value_accounts,
    "positive_account_totals": ledger.positive_account_totals,
    "customer_account_totals": ledger.customer_account_totals,
    "orphan_transactions": ledger.orphan_transactions,
    "known_account_transactions": ledger.known_account_transactions,
    "account_summary_report": ledger.account_summary_report,
    "csv_header_check": transactions.csv_header_check,
    "batch_file_selection": transactions.batch_file_selection,
    "bronze_batch_inventory": transactions.bronze_batch_inventory,
    "duplicate_transaction_ids": transactions.duplicate_transaction_ids,
    "redelivered_files": transactions.redelivered_files,
    "source_state_as_of": warehouse.source_state_as_of,
    "check_unique_key": warehouse.check_unique_key,
    "check_foreign_key": warehouse.check_foreign_key,
    "check_not_null": warehouse.check_not_null,
    "check_domain": warehouse.check_domain,
    "stage_customers": warehouse.stage_customers,
    "stage_products": warehouse.stage_products,
    "stage_orders": warehouse.stage_orders,
    "stage_order_items": warehouse.stage_order_items,
    "earliest_order_date": warehouse.earliest_order_date,
    "late_arriving_orders": warehouse.late_arriving_orders,
}


def test_every_reference_has_a_job():
    assert set(REFERENCE_SQL) == set(JOBS)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference_sql(spark, data_root, folder, name):
    tables_dir = os.path.join(data_root, folder)
    result = JOBS[name](spark, tables_dir)
    expected = rows_of_duckdb(REFERENCE_SQL[name], tables_dir, result.columns)
    got = rows_of_spark(result)
    assert got == expected, f"{name}: only in Spark {list((got - expected).items())[:3]}, only in DuckDB {list((expected - got).items())[:3]}"
