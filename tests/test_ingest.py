"""Bronze CSV ingest on files written by the test (transaction values are made up)."""

import datetime as dt
import os

import pytest

from ledgerforge.plans.bronze_to_silver import batch_run_status, run_bronze_to_silver
from ledgerforge.sources import csv_ingest

HEADER = "TransactionId,AccountId,CreatedDate,Amount,Currency,TransactionType"
D1, D2 = dt.date(2026, 9, 1), dt.date(2026, 9, 2)


def put(root, day, name, text):
    path = os.path.join(root, day.isoformat(), name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text)
    return path


ROWS = f"{HEADER}\nT1,A1,2026-08-20,100.00,JMD,Deposit\nT2,, 2026-08-21 ,\" 5,00\",JMD,\"Say \"\"hi\"\"\"\n"


def test_round_trip_rerun_and_sibling_batches(spark, scratch):
    landing, bronze = os.path.join(scratch, "landing"), os.path.join(scratch, "bronze")
    put(landing, D1, "a.csv", ROWS)
    put(landing, D2, "b.csv", ROWS)
    csv_ingest.ingest_batches(spark, landing, bronze, [D1])
    csv_ingest.ingest_batches(spark, landing, bronze, [D2])
    report = csv_ingest.ingest_batches(spark, landing, bronze, [D1])
    assert [(b.status, b.source_count, b.written_count) for b in report.batches] == [("LOADED", 2, 2)]
    rows = csv_ingest.read_bronze(spark, bronze).collect()
    assert sorted((r.batch_date, r.transaction_id) for r in rows) == [(D1, "T1"), (D1, "T2"), (D2, "T1"), (D2, "T2")]
    t2 = [r for r in rows if r.transaction_id == "T2"][0]
    assert (t2.account_id, t2.created_date, t2.amount, t2.transaction_type) == (None, " 2026-08-21 ", " 5,00", 'Say "hi"')
    one = csv_ingest.read_bronze(spark, bronze, D2)
    assert one.count() == 2 and one.schema.fieldNames()[-1] == "batch_date"


def test_bad_header_refuses_the_batch_before_writing(spark, scratch):
    landing, bronze = os.path.join(scratch, "landing"), os.path.join(scratch, "bronze")
    put(landing, D1, "a.csv", ROWS)
    put(landing, D1, "sub/b.csv", "AccountId,TransactionId,CreatedDate,Amount,Currency,TransactionType\nT9,A9,x,1,J,D\n")
    report = csv_ingest.ingest_batches(spark, landing, bronze, [D1])
    assert report.batches[0].status == "FAILED" and "HEADER_MISMATCH" in report.batches[0].reason
    assert not os.path.exists(bronze)


def test_file_selection_bom_hidden_names_and_extensions(spark, scratch):
    landing, bronze = os.path.join(scratch, "landing"), os.path.join(scratch, "bronze")
    put(landing, D1, "a.csv", "﻿" + ROWS)
    put(landing, D1, "_under.csv", f"{HEADER}\nT3,A3,2026-08-20,1.00,JMD,Deposit\n")
    put(landing, D1, "resend/.hidden.csv", f"{HEADER}\nT4,A4,2026-08-20,1.00,JMD,Deposit\n")
    put(landing, D1, "skip.CSV", "not,a,header\n")
    put(landing, D1, "skip.csv.bak", "not,a,header\n")
    report = csv_ingest.ingest_batches(spark, landing, bronze, [D1], path_prefix=scratch)
    assert report.batches[0].status == "LOADED" and report.batches[0].n_files == 3
    rows = csv_ingest.read_bronze(spark, bronze).collect()
    assert sorted(r.transaction_id for r in rows) == ["T1", "T2", "T3", "T4"]
    assert {r.source_file for r in rows if r.transaction_id == "T4"} == {f"/landing/{D1.isoformat()}/resend/.hidden.csv"}


def test_zero_byte_file_and_missing_folder_fail(spark, scratch):
    landing, bronze = os.path.join(scratch, "landing"), os.path.join(scratch, "bronze")
    put(landing, D1, "a.csv", ROWS)
    put(landing, D1, "empty.csv", "")
    report = csv_ingest.ingest_batches(spark, landing, bronze, [D1, D2])
    status = {b.batch_date: (b.status, b.reason.split(":")[0]) for b in report.batches}
    assert status == {D1: ("FAILED", "BAD_FILE"), D2: ("FAILED", "NO_FILES")}


def test_header_only_rerun_empties_the_batch(spark, scratch):
    landing, bronze = os.path.join(scratch, "landing"), os.path.join(scratch, "bronze")
    path = put(landing, D1, "a.csv", ROWS)
    csv_ingest.ingest_batches(spark, landing, bronze, [D1])
    with open(path, "w") as f:
        f.write(HEADER + "\n")
    report = csv_ingest.ingest_batches(spark, landing, bronze, [D1])
    assert report.batches[0].source_count == 0
    assert csv_ingest.read_bronze(spark, bronze, D1).count() == 0


def test_file_headers_reads_first_lines(spark, scratch):
    a = put(scratch, D1, "a.csv", "x,y\r\nrest\n")
    b = put(scratch, D1, "b.csv", "")
    got = {r.file_path: r.header for r in csv_ingest.file_headers(spark, [a, b]).collect()}
    assert got == {a: "x,y", b: None}


@pytest.mark.parametrize("doubled", [False, True])
def test_every_row_arrives_whatever_the_file_is_called(spark, scratch, monkeypatch, doubled):
    monkeypatch.chdir(scratch)
    names = ["a b.csv", "x%20y.csv", "x[1].csv", "p+q.csv", "{z}*.csv", "_h i.csv", "é.csv"]
    for i, name in enumerate(names):
        put(os.path.join(scratch, "landing"), D1, name, f"{HEADER}\nT{i},A,2026-08-20,1.00,JMD,Deposit\n")
    landing = scratch + "//landing/" if doubled else "landing"
    report = csv_ingest.ingest_batches(spark, landing, os.path.join(scratch, "bronze"), [D1], path_prefix=scratch)
    assert [(b.status, b.source_count) for b in report.batches] == [("LOADED", len(names))]
    rows = csv_ingest.read_bronze(spark, os.path.join(scratch, "bronze")).collect()
    assert {r.transaction_id: r.source_file for r in rows} == {f"T{i}": f"/landing/{D1}/{name}" for i, name in enumerate(names)}


def test_hidden_names_change_neither_long_fields_nor_line_breaks(spark, scratch):
    landing, bronze = os.path.join(scratch, "landing"), os.path.join(scratch, "bronze")
    text = f'{HEADER}\n{"T" * 200_000},A,2026-08-20,1.00,JMD,Deposit\nT2,"A\nB",2026-08-20,1.00,JMD,Deposit\nT3,A\rT4,A\r\n'
    put(landing, D1, "a.csv", text)
    put(landing, D1, "_a.csv", text)
    csv_ingest.ingest_batches(spark, landing, bronze, [D1])
    found = {}
    for row in csv_ingest.read_bronze(spark, bronze).collect():
        found.setdefault(row.source_file.endswith("_a.csv"), set()).add(row[:6])
    assert found[True] == found[False]


def test_mismatch_keeps_the_old_batch_and_finishes_the_others(spark, scratch, monkeypatch):
    """Bronze in a folder whose name has a space; the second load of the first day seems to lose a row."""
    landing, bronze, silver = (os.path.join(scratch, name) for name in ("landing", "my bronze", "my silver"))
    put(landing, D1, "a.csv", ROWS)
    run_bronze_to_silver(spark, landing, bronze, silver, [D1])
    for day in (D1, D2):
        put(landing, day, "a.csv", f"{HEADER}\nT9,A1,2026-08-20,100.00,JMD,Deposit\n")
    counts = csv_ingest.written_counts
    monkeypatch.setattr(csv_ingest, "written_counts", lambda *args: counts(*args) | {D1: 0})
    with pytest.raises(csv_ingest.CountMismatch, match="2026-09-01"):
        csv_ingest.ingest_batches(spark, landing, bronze, [D1, D2])
    log = run_bronze_to_silver(spark, landing, bronze, silver, [D1, D2])
    stored = {(r.batch_date, r.transaction_id) for r in csv_ingest.read_bronze(spark, bronze).collect()}
    assert stored == {(D1, "T1"), (D1, "T2"), (D2, "T9")}
    ended = [(r.batch_date, r.status, r.error_code, r.input_count) for r in batch_run_status(log).orderBy("started_at", "batch_date").collect()]
    assert ended == [(D1, "Success", None, 2), (D1, "Failed", "COUNT_MISMATCH", None), (D2, "Success", None, 1)]


def test_batches_are_counted_without_a_counter_for_each_at_every_row(spark, scratch, monkeypatch):
    landing, bronze = os.path.join(scratch, "landing"), os.path.join(scratch, "bronze")
    put(landing, D1, "a.csv", ROWS)
    put(landing, D1, "sub/_b.csv", ROWS)
    put(landing, D2, "only header.csv", f"{HEADER}\n")

    def observe(*_):
        raise AssertionError("each row would pass as many counters as there are batches")

    monkeypatch.setattr(type(spark.range(1)), "observe", observe)
    report = csv_ingest.ingest_batches(spark, landing, bronze, [D1, D2], path_prefix=landing)
    assert [(b.batch_date, b.status, b.source_count, b.written_count) for b in report.batches] == [(D1, "LOADED", 4, 4), (D2, "LOADED", 0, 0)]
    stored = {r.source_file for r in csv_ingest.read_bronze(spark, bronze).collect()}
    assert stored == {"/2026-09-01/a.csv", "/2026-09-01/sub/_b.csv"}
