"""Account analytics on small ledgers and Gold reports against brute force (made-up ids)."""

import datetime as dt
from collections import defaultdict
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerforge.operators import accounts as acc
from ledgerforge.operators import gold, sketches

LEDGER = "transaction_id string, account_id string, amount decimal(18,2)"
BASE = [("L-1", "P7", Decimal("80.00")), ("L-2", "P8", Decimal("-12.50")), ("L-3", "P9", Decimal("1200.00")),
        ("L-4", "P7", Decimal("-5.00"))]
ACCOUNTS = [("P7", "C1", "Checking"), ("P8", "C2", "Loan"), ("P9", "C3", "Savings")]
ACCOUNT = "account_id string, customer_id string, account_type string"


def ledger(spark, rows):
    return spark.createDataFrame(rows, LEDGER)


def test_filter_by_sign(spark):
    rows = BASE + [("L-8", "P7", None), ("L-9", "P7", Decimal("0.00"))]
    sides = {r.transaction_id: r.side for r in acc.filter_by_sign(ledger(spark, rows)).collect()}
    assert sides == {"L-1": "non_negative", "L-2": "negative", "L-3": "non_negative", "L-4": "negative", "L-9": "non_negative"}


def test_append_correction_and_fees(spark):
    df = acc.ledger_append(ledger(spark, BASE), ledger(spark, [("L-5", "P5", Decimal("10.10"))]))
    df = acc.amount_correction(df, {"L-3": Decimal("900.00")})
    fees = [str(r.fee) for r in acc.fee_projection(df).orderBy("transaction_id").collect()]
    assert fees == ["0.8000", "-0.1250", "9.0000", "-0.0500", "0.1010"]
    assert acc.fee_projection(df).schema["fee"].dataType.simpleString() == "decimal(21,4)"


def test_correction_with_null_and_unknown_ids(spark):
    rows = BASE + [("L-1", "P7", Decimal("1.00"))]
    out = acc.amount_correction(ledger(spark, rows), {"L-1": None, "L-77": Decimal("5.00")}).collect()
    assert len(out) == 5 and [r.amount for r in out if r.transaction_id == "L-1"] == [None, None]
    frame = spark.createDataFrame([("L-2", Decimal("9.99"))], "transaction_id string, corrected_amount decimal(18,2)")
    assert {r.transaction_id: r.amount for r in acc.amount_correction(ledger(spark, BASE), frame).collect()}["L-2"] == Decimal("9.99")


def test_totals_threshold_and_positive(spark):
    rows = BASE + [("L-5", "P8", Decimal("40.00")), ("L-6", "P6", Decimal("-3.00"))]
    totals = acc.account_totals(ledger(spark, rows))
    got = {r.account_id: (str(r.total_amount), r.num_transactions) for r in totals.collect()}
    assert got == {"P6": ("-3.00", 1), "P7": ("75.00", 2), "P8": ("27.50", 2), "P9": ("1200.00", 1)}
    assert [r.account_id for r in acc.high_value_accounts(totals).collect()] == ["P9"]
    assert {r.account_id for r in acc.positive_account_totals(ledger(spark, rows)).collect()} == {"P7", "P8", "P9"}


def test_orphans_and_known_partition_the_ledger(spark):
    rows = BASE + [("L-6", "Q0", Decimal("2.00"))]
    accounts = spark.createDataFrame(ACCOUNTS + [ACCOUNTS[0]], ACCOUNT)
    orphans = [r.transaction_id for r in acc.orphan_transactions(ledger(spark, rows), accounts).collect()]
    known = sorted(r.transaction_id for r in acc.known_account_transactions(ledger(spark, rows), accounts).collect())
    assert orphans == ["L-6"] and known == ["L-1", "L-2", "L-3", "L-4"]


def test_account_summary(spark):
    rows = BASE + [("L-5", "Q0", None), ("L-6", "P8", Decimal("-1.00"))]
    accounts = spark.createDataFrame(ACCOUNTS + [("P7", "C1", "Loan")], ACCOUNT)
    got = {r.account_id: r for r in acc.account_summary_report(ledger(spark, rows), accounts).collect()}
    assert got["P7"].account_types == ["Checking", "Loan"] and got["P7"].is_known
    assert got["Q0"].total_amount is None and got["Q0"].is_high_value is False and got["Q0"].account_types == []
    assert got["P8"].positive_total == Decimal("0.00") and got["P9"].is_high_value


SILVER = "transaction_id string, account_id string, created_date date, amount decimal(18,2), transaction_type string, batch_date date, is_valid_record boolean, rejection_reasons array<string>"


def silver_rows():
    d = dt.date
    # Made-up rows: a hot account, a NULL account, both types, rejected rows with several codes.
    return [
        ("T1", "A1", d(2026, 1, 1), Decimal("10.00"), "Deposit", d(2026, 1, 2), True, []),
        ("T2", "A1", d(2026, 1, 1), Decimal("4.00"), "Withdrawal", d(2026, 1, 2), True, []),
        ("T3", "A1", d(2026, 2, 3), Decimal("1.50"), "Deposit", d(2026, 2, 4), True, []),
        ("T4", None, d(2026, 3, 3), Decimal("2.00"), "Deposit", d(2026, 3, 4), True, []),
        ("T5", "A2", d(2026, 1, 5), Decimal("7.00"), "Withdrawal", d(2026, 1, 6), True, []),
        ("T6", "A2", None, Decimal("-1.00"), "Deposit", d(2026, 1, 6), False, ["INVALID_DATE", "INVALID_AMOUNT"]),
        ("T7", "A2", d(2026, 1, 5), None, "x", d(2026, 1, 6), False, ["INVALID_AMOUNT", "INVALID_TRANSACTION_TYPE"]),
        ("T1", "A3", d(2026, 1, 5), Decimal("3.00"), "Deposit", d(2026, 1, 6), True, []),
    ]


def test_gold_reports_match_brute_force(spark):
    rows = silver_rows()
    silver = spark.createDataFrame(rows, SILVER)
    accepted = silver.where("is_valid_record")
    sign = {"Deposit": 1, "Withdrawal": -1}
    balances = defaultdict(lambda: [Decimal(0), 0, None, None])
    for r in rows:
        if r[6]:
            b = balances[r[1]]
            b[0] += sign.get(r[4], 0) * r[3]
            b[1] += 1
            b[2] = min(filter(None, [b[2], r[2]]))
            b[3] = max(filter(None, [b[3], r[2]]))
    got = {r.account_id: [r.balance, r.n_transactions, r.first_date, r.last_date] for r in gold.account_balances(accepted).collect()}
    assert got == {k: v for k, v in balances.items()}

    report = {r.account_id: (r.n_total, r.n_rejected, r.top_reason) for r in gold.exception_report(silver).collect()}
    assert report == {"A2": (3, 2, "INVALID_AMOUNT")}

    change = {(r.account_id, r.month): (r.net_flow, r.prev_net_flow, r.change) for r in gold.monthly_account_change(accepted).collect()}
    assert change[("A1", dt.date(2026, 2, 1))] == (Decimal("1.50"), Decimal("6.00"), Decimal("-4.50"))
    assert change[(None, dt.date(2026, 3, 1))] == (Decimal("2.00"), Decimal("0.00"), Decimal("2.00"))

    daily = {r.created_date: (r.n_deposits, r.n_withdrawals, r.net_flow) for r in gold.daily_transaction_summary(accepted).collect()}
    assert daily[dt.date(2026, 1, 1)] == (1, 1, Decimal("6.00"))

    totals = {r.batch_date: (r.input_amount, r.accepted_amount, r.rejected_amount, r.n_null_amount, r.balanced) for r in gold.control_totals(silver).collect()}
    assert totals[dt.date(2026, 1, 6)] == (Decimal("9.00"), Decimal("10.00"), Decimal("-1.00"), 1, True)

    dups = {r.transaction_id: (r.n_batches, r.n_rows, r.n_accepted) for r in gold.cross_batch_duplicates(silver).collect()}
    assert dups == {"T1": (2, 2, 2)}


def test_currency_and_reference_checks(spark):
    d = dt.date(2026, 1, 1)
    rows = [("T1", "A1", " jmd ", d), ("T2", "", "USD", d), ("T3", "A9", "", d), ("T4", None, None, d), ("T5", "A1", "JMD", d)]
    accepted = spark.createDataFrame(rows, "transaction_id string, account_id string, currency string, batch_date date")
    got = {r.transaction_id: r.normalized_currency for r in gold.currency_exceptions(accepted).collect()}
    assert got == {"T2": "USD", "T3": None, "T4": None}
    accounts = spark.createDataFrame([("A1", "C1", "Loan"), ("A1", "C1", "Loan")], "account_id string, customer_id string, account_type string")
    refs = {r.transaction_id: r.reason for r in gold.account_reference_check(accepted, accounts).collect()}
    assert refs == {"T2": "MISSING_ACCOUNT", "T3": "UNKNOWN_ACCOUNT", "T4": "MISSING_ACCOUNT"}


def test_sketches_meet_their_bounds(spark):
    rows = [("A0", dt.date(2026, 1, 1))] * 300 + [(f"A{i}", dt.date(2026, 1, 1)) for i in range(1, 701)] + [(None, dt.date(2026, 1, 1))] * 5
    bronze = spark.createDataFrame(rows, "account_id string, batch_date date")
    est = sketches.approx_distinct_accounts(bronze).first()
    assert abs(est.n_accounts_est - 701) <= 0.05 * 701 and est.n_rows == 1005
    top = {r.account_id: r.n_rows_est for r in sketches.approx_top_accounts(bronze).collect()}
    assert top == {"A0": 300.0}
    amounts = spark.createDataFrame([(dt.date(2026, 1, 1), Decimal(i)) for i in range(1, 1001)], "batch_date date, amount decimal(18,2)")
    q = sketches.approx_amount_quantiles(amounts).first()
    assert abs(q.p50 - 500) <= 10 and abs(q.p90 - 900) <= 10 and abs(q.p99 - 990) <= 10 and q.n_accepted == 1000


def test_file_rejection_rates(spark):
    d = dt.date(2026, 1, 6)
    rows = [
        ("f1", d, True, []), ("f1", d, False, ["INVALID_DATE", "INVALID_AMOUNT"]), ("f1", d, False, ["INVALID_AMOUNT"]),
        ("f2", d, True, []),
    ]
    silver = spark.createDataFrame(rows, "source_file string, batch_date date, is_valid_record boolean, rejection_reasons array<string>")
    got = {r.source_file: (r.n_rows, r.n_rejected, r.top_reason) for r in gold.file_rejection_rates(silver).collect()}
    assert got == {"f1": (3, 2, "INVALID_AMOUNT"), "f2": (1, 0, None)}


def test_repeated_transactions_count_once(spark):
    day = [dt.date(2026, 3, d) for d in (1, 2, 3)]
    rows = [("T1", "5.00", day[1]), ("T1", "4.00", day[0]), ("T1", "4.00", day[2]), ("t1", "1.00", day[2])]
    accepted = spark.createDataFrame(
        [(i, "P7", day[0], Decimal(amount), "JMD", "Deposit", batch) for i, amount, batch in rows],
        "transaction_id string, account_id string, created_date date, amount decimal(18,2), currency string, "
        "transaction_type string, batch_date date",
    )
    kept = gold.unique_transactions(accepted)
    assert sorted((r.transaction_id, str(r.amount), r.batch_date, r.n_set_aside) for r in kept.collect()) == [
        ("T1", "4.00", day[0], 2), ("t1", "1.00", day[2], 0)]
    aside = gold.later_repeats(accepted, kept).collect()
    assert sorted((r.transaction_id, r.batch_date, r.kept_batch_date) for r in aside) == [("T1", day[1], day[0]), ("T1", day[2], day[0])]


def test_customers_total_their_accounts(spark):
    accounts = [*ACCOUNTS, ("P7", "C1", "Loan"), ("P8", "C1", "Loan"), ("P6", "C4", "Loan")]
    found = acc.customer_account_totals(ledger(spark, BASE + [("L-8", "P7", None)]), spark.createDataFrame(accounts, ACCOUNT))
    assert sorted(map(tuple, found.collect())) == [
        ("C1", 2, 2, 4, Decimal("62.50")), ("C2", 1, 1, 1, Decimal("-12.50")), ("C3", 1, 1, 1, Decimal("1200.00")), ("C4", 1, 0, 0, None)]
