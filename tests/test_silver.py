"""Silver validation: a sample batch, single rules and a brute-force check on odd rows."""

import datetime as dt
import re
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pytest
from pyspark.sql import functions as F

from ledgerforge.operators import transactions as tx

RAW = "transaction_id string, account_id string, created_date string, amount string, currency string, transaction_type string, source_file string, batch_date date"
BATCH = dt.date(2026, 9, 1)


def bronze(spark, rows, batch=BATCH):
    return spark.createDataFrame([(*r, "f.csv", batch) for r in rows], RAW)


# A small batch with one fault of each kind, made up for this test.
SAMPLE = [
    ("K-17", "B1", "2026-08-30", "19.99", "JMD", "Withdrawal"),
    ("K-18", "B2", "2026-08-31", "0", "JMD", "Deposit"),
    ("K-19", "B1", "2026-08-31", "7.5", "JMD", "Transfer"),
    ("K-20", "B3", "31/08/2026", "12", "JMD", "Deposit"),
    ("K-21", "B3", "2026-08-31", "1e3", "JMD", "Deposit"),
    ("K-21", "B4", "2026-08-29", "5.00", "JMD", "Deposit"),
    (None, "B4", "2026-08-31", "3.00", "JMD", "Deposit"),
    ("K-22", "B5", "2026-08-31", "1000.00", "JMD", "Deposit"),
]


def test_each_fault_rejects_its_row(spark):
    accepted, rejected = tx.split_accepted_rejected(tx.silver_transform(bronze(spark, SAMPLE)))
    assert sorted(r.transaction_id for r in accepted.collect()) == ["K-17", "K-22"]
    assert Counter((r.transaction_id, tuple(r.rejection_reasons)) for r in rejected.collect()) == {
        ("K-18", ("INVALID_AMOUNT",)): 1, ("K-19", ("INVALID_TRANSACTION_TYPE",)): 1, ("K-20", ("INVALID_DATE",)): 1,
        ("K-21", ("INVALID_AMOUNT", "DUPLICATE_TRANSACTION_ID")): 1, ("K-21", ("DUPLICATE_TRANSACTION_ID",)): 1,
        (None, ("INVALID_TRANSACTION_ID",)): 1,
    }


def test_null_record_flag_is_rejected_not_lost(spark):
    df = spark.createDataFrame([("a", True), ("b", False), ("c", None)], "transaction_id string, is_valid_record boolean")
    accepted, rejected = tx.split_accepted_rejected(df)
    assert [r.transaction_id for r in accepted.collect()] == ["a"]
    assert sorted(r.transaction_id for r in rejected.collect()) == ["b", "c"]


def test_null_batch_date_fails_the_date_rule(spark):
    rows = [("T1", "A1", "2026-08-20", "10.00", "JMD", "Deposit")]
    silver = tx.silver_transform(bronze(spark, rows, batch=None)).first()
    assert silver.is_valid_date is False and silver.rejection_reasons == ["INVALID_DATE"]


def test_duplicate_counts_after_trimming(spark):
    rows = [(i, "A", "2026-08-20", "1.00", "JMD", "Deposit") for i in ["T100", " T100 ", "T101", "\tT101"]]
    counts = Counter((r.transaction_id, r.transaction_id_count) for r in tx.silver_transform(bronze(spark, rows)).collect())
    assert counts == Counter({("T100", 2): 2, ("T101", 1): 1, ("\tT101", 1): 1})


def test_rows_are_not_shuffled_to_learn_of_few_repeated_ids(spark):
    rows = [(i, "A", "2026-08-20", "1.00", "JMD", "Deposit") for i in ["T100", "T100", "T101", None]]
    counted = tx.transaction_id_counts(bronze(spark, rows))
    plan = counted._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
    assert sorted(r.transaction_id_count for r in counted.collect()) == [1, 1, 2, 2]


def test_duplicates_are_counted_per_batch(spark):
    rows = [("T1", "A", "2026-08-20", "1.00", "JMD", "Deposit")]
    df = bronze(spark, rows, dt.date(2026, 9, 1)).unionByName(bronze(spark, rows, dt.date(2026, 9, 2)))
    assert {r.transaction_id_count for r in tx.silver_transform(df).collect()} == {1}


def test_null_ids_form_one_group(spark):
    two = [(None, "A", "2026-08-20", "1.00", "JMD", "Deposit")] * 2
    one = [(None, "A", "2026-08-20", "1.00", "JMD", "Deposit")]
    reasons_two = {tuple(r.rejection_reasons) for r in tx.silver_transform(bronze(spark, two)).collect()}
    reasons_one = {tuple(r.rejection_reasons) for r in tx.silver_transform(bronze(spark, one)).collect()}
    assert reasons_two == {("DUPLICATE_TRANSACTION_ID", "INVALID_TRANSACTION_ID")}
    assert reasons_one == {("INVALID_TRANSACTION_ID",)}


@pytest.mark.parametrize(
    "text, valid",
    [("100", True), ("100.0", True), ("100.00", True), ("0.01", True), ("007", True), ("5\n", True),
     ("100.000", False), ("0.00", False), ("100.005", False), (" 100.00", False), ("+5", False), (".5", False),
     ("5.", False), ("1e2", False), ("1,250.00", False), ("12345678901234567", False), ("-5", False), ("", False)],
)
def test_amount_boundaries(spark, text, valid):
    row = tx.silver_transform(bronze(spark, [("T1", "A", "2026-08-20", text, "JMD", "Deposit")])).first()
    assert row.is_valid_amount is valid


# Brute force: the rules restated in plain Python over odd rows -------------------------------

AMOUNT_RE = re.compile(r"^[0-9]+(\.[0-9]{1,2})?$")
DATE_RE = re.compile(r"^(\d{4})(?:-(\d{1,2})(?:-(\d{1,2})(?:[ T].*)?)?)?$", re.S)


def py_trim(s):
    return None if s is None else s.strip(" ")


def py_amount(s):
    if s is None:
        return None
    t = s.strip(" ").strip()
    if not re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", t):
        return None
    try:
        v = Decimal(t).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return v if abs(v) < Decimal(10) ** 16 else None


def py_date(s):
    if s is None:
        return None
    m = DATE_RE.match(s.strip(" ").strip())
    if not m:
        return None
    y, mo, d = int(m.group(1)), int(m.group(2) or 1), int(m.group(3) or 1)
    try:
        return dt.date(y, mo, d)
    except ValueError:
        return None


def brute_force(rows, batch):
    ids = [py_trim(r[0]) for r in rows]
    counts = Counter(ids)
    out = []
    for r, tid in zip(rows, ids):
        created, amount, ttype = py_date(r[2]), py_amount(r[3]), py_trim(r[5])
        flags = [
            created is not None and created <= batch,
            amount is not None and amount > 0 and r[3] is not None and bool(AMOUNT_RE.match(r[3].removesuffix("\n"))),
            ttype in ("Deposit", "Withdrawal"),
            counts[tid] == 1,
            tid is not None and tid != "",
        ]
        codes = [c for c, ok in zip(tx.REJECTION_CODES, flags) if not ok]
        out.append((tid, created, amount, ttype, counts[tid], all(flags), tuple(codes)))
    return Counter(out)


# Odd rows: padded, tabbed and repeated ids, odd amounts, dates and types (made up for the test).
ODD = [
    ("TX1", "A1", "2026-08-31", "10.00", "JMD", "Deposit"),
    (" TX1", "A1", "2026-09-01", "10.5", "JMD", " Withdrawal "),
    ("TX1\t", "A2", "2026-09-02", "10", "JMD", "Deposit"),
    (None, "A3", "2026", "+5", None, "deposit"),
    (None, None, "2026-8", ".5", "", "Transfer"),
    (" ", "A4", "2026-08-05 junk", "5.", "JMD", None),
    ("", "A5", "2026/08/05", "1e2", "JMD", "Deposit"),
    ("TX2", "A6", "20260805", "100.005", "JMD", "Deposit"),
    ("TX3", "A7", "2026-1-5", "１２３", "JMD", "Withdrawal"),
    ("TX4", "A8", "2026-01-05T10:00", "5\n", "JMD", "Withdrawal"),
    ("TX5", "A9", "BadDate", "12345678901234567", "JMD", "Deposit"),
    ("TX6", "A9", None, None, "JMD", "Deposit"),
    ("TX7", "A10", "2026-08-01", "1,250.00", "JMD", "Withdrawal"),
    ("TX8", "A10", "2026-08-01", "-12.50", "JMD", "Withdrawal"),
    ("TX9", "A10", "2026-08-01", "0.00", "JMD", "Deposit"),
]


def test_silver_matches_brute_force_on_odd_rows(spark):
    silver = tx.silver_transform(bronze(spark, ODD))
    got = Counter(
        (r.transaction_id, r.created_date, r.amount, r.transaction_type, r.transaction_id_count, r.is_valid_record,
         tuple(r.rejection_reasons))
        for r in silver.collect()
    )
    assert got == brute_force(ODD, BATCH)
    # Unicode decimal digits count as digits when parsing, yet fail the plain-digits rule.
    assert [k[2] for k in got if k[0] == "TX3"] == [Decimal("123.00")]


def test_rejection_summary_and_reconciliation(spark):
    silver = tx.silver_transform(bronze(spark, SAMPLE))
    accepted, rejected = tx.split_accepted_rejected(silver)
    summary = {(r.reason): r.n_rows for r in tx.rejection_reason_summary(rejected).collect()}
    assert summary == {"INVALID_AMOUNT": 2, "DUPLICATE_TRANSACTION_ID": 2, "INVALID_DATE": 1, "INVALID_TRANSACTION_TYPE": 1, "INVALID_TRANSACTION_ID": 1}
    rec = tx.reconcile_counts(silver, accepted, rejected).first()
    assert (rec.input_count, rec.accepted_count, rec.rejected_count, rec.reconciled) == (8, 2, 6, True)
    tx.assert_reconciled(tx.reconcile_counts(silver, accepted, rejected))
    with pytest.raises(ValueError):
        tx.assert_reconciled(tx.reconcile_counts(silver, accepted, rejected.limit(5)))


def test_validation_report_orders_by_id_nulls_first(spark):
    report = tx.validation_report(tx.silver_transform(bronze(spark, ODD))).collect()
    ids = [r.transaction_id for r in report]
    assert ids[0] is None and ids[1] is None
    rest = ids[2:]
    assert rest == sorted(rest)


def test_duplicate_transaction_ids_variants(spark):
    rows = [("T1", "A", "x", "1", "J", "D"), (" T1", "A", "x", "1", "J", "D"), ("T1", "A", "x", "1", "J", "D"),
            (None, "A", "x", "1", "J", "D"), (None, "A", "x", "1", "J", "D"), ("T2", "A", "x", "1", "J", "D")]
    got = {(r.transaction_id, r.n_rows, r.n_variants) for r in tx.duplicate_transaction_ids(bronze(spark, rows)).collect()}
    assert got == {("T1", 3, 2), (None, 2, 1)}


def test_a_row_lost_in_validation_fails_its_batch(spark, scratch, monkeypatch):
    from ledgerforge.plans import silver_batches

    whole = tx.silver_transform
    monkeypatch.setattr(tx, "silver_transform", lambda rows: whole(rows).where("transaction_id != 'K-17'"))
    _, counts = silver_batches.materialize_silver(spark, bronze(spark, SAMPLE[:3]))
    assert counts == {BATCH: 3}
    with pytest.raises(ValueError, match="reconciliation"):
        silver_batches.silver_batch_load(spark, bronze(spark, SAMPLE[:3]), scratch + "/silver")
