"""Stored Silver batches under the account and currency rules (made-up transactions)."""

import datetime as dt
from decimal import Decimal

import pytest

from ledgerforge.plans.revalidation import RevalidatedSilver, revalidation_losses
from ledgerforge.plans.silver_batches import silver_batch_load

DAY, NEXT = dt.date(2026, 3, 1), dt.date(2026, 3, 2)
BRONZE = [
    ("T1", "A1", "2026-03-01", "10.00", " jmd", "Deposit", "f.csv", DAY),
    ("T2", "A9", "2026-03-01", "4.50", "JMD", "Deposit", "f.csv", DAY),
    ("T3", "A1", "2026-03-01", "2.00", "EUR", "Withdrawal", "f.csv", DAY),
    ("T4", "", "never", "1.00", None, "Deposit", "f.csv", DAY),
    ("T5", None, "2026-03-02", "7.00", "JMD", "Deposit", "f.csv", NEXT),
]
ACCOUNTS = [("A1",), ("A1",), ("",), (None,), ("a9",)]


def test_batches_change_over_together(spark, scratch):
    columns = "transaction_id string, account_id string, created_date string, amount string, currency string, transaction_type string"
    bronze = spark.createDataFrame(BRONZE, f"{columns}, source_file string, batch_date date")
    silver_batch_load(spark, bronze, scratch)
    silver = RevalidatedSilver(spark, scratch)
    with pytest.raises(LookupError):
        silver.read()
    accounts = spark.createDataFrame(ACCOUNTS, "account_id string")
    silver.run(accounts)
    assert {tuple(row) for row in revalidation_losses(silver.read()).collect()} == {
        (DAY, 4, 3, 1, 2, 2, Decimal("6.50")), (NEXT, 1, 1, 0, 1, 0, Decimal("7.00")),
    }
    accepted = silver.read("accepted").collect()
    assert [(row.transaction_id, row.normalized_currency, row.rejection_reasons) for row in accepted] == [("T1", "JMD", [])]
    reasons = {row.transaction_id: row.rejection_reasons for row in silver.read("rejected").collect()}
    assert reasons["T4"][0] == "INVALID_DATE" and reasons["T4"][-2:] == ["INVALID_ACCOUNT", "INVALID_CURRENCY"]
    assert reasons["T2"] == ["INVALID_ACCOUNT"] and reasons["T3"] == ["INVALID_CURRENCY"]

    with pytest.raises(Exception):
        silver.run(accounts.withColumnRenamed("account_id", "number"))
    assert silver.read().count() == len(BRONZE)
    silver.run(accounts, ["JMD", "EUR"])
    assert silver.read("accepted").count() == 2
