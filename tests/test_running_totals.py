"""Running totals against plain sums, with one account that holds most rows (all made up), and the statements built on them."""

import os
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from ledgerforge.jobs.gold import account_balances, account_statements
from ledgerforge.operators.running import running_totals


@pytest.fixture
def many_ranges(spark):
    """Keeps small ranges apart, as large ones are."""
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "false")
    yield
    spark.conf.set(name, before)


def test_groups_over_several_ranges(spark, many_ranges):
    draw = random.Random(5)
    rows = [(draw.choice(["hot", "hot", "hot", "a", "b", None]), day, draw.choice([None, -3, 0, 8]), "x") for day in range(500)]
    draw.shuffle(rows)
    df = spark.createDataFrame(rows, "account string, day int, amount int, n string").repartition(7)
    found = running_totals(df, ["account"], ["day"], {"n": F.lit(1), "balance": F.col("amount")})
    assert found.columns == ["account", "day", "amount", "n", "balance"]
    so_far, expected = defaultdict(lambda: (0, 0)), set()
    for account, day, amount, _ in sorted(rows, key=lambda row: row[1]):
        n, balance = so_far[account]
        so_far[account] = n + 1, balance + (amount or 0)
        expected.add((account, day, amount, *so_far[account]))
    assert {tuple(row) for row in found.collect()} == expected
    assert running_totals(df.limit(0), ["account"], ["day"], {"n": F.lit(1)}).count() == 0


def test_statements_end_with_the_balance(spark, data_root, many_ranges):
    tables = os.path.join(data_root, "odd")
    entries = account_statements(spark, tables).collect()
    by_account = defaultdict(list)
    for entry in entries:
        by_account[entry.account_id].append(entry)
    balances = {row.account_id: row.balance for row in account_balances(spark, tables).collect()}
    assert len(balances) > 5 and balances.keys() == by_account.keys()
    for account, found in by_account.items():
        found.sort(key=lambda entry: entry.entry_no)
        assert [entry.entry_no for entry in found] == list(range(1, len(found) + 1))
        order = [(entry.created_date, entry.batch_date, entry.transaction_id) for entry in found]
        assert order == sorted(order)
        assert found[-1].balance_after == balances[account]
