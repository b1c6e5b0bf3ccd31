"""Gold tables published run by run, against the reports over all batches at once; and repeated files."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from ledgerforge.jobs.gold import gold_publish_run
from ledgerforge.jobs.transactions import silver
from ledgerforge.operators import gold
from ledgerforge.operators.redeliveries import contained_files, file_contents
from ledgerforge.plans.gold_tables import GoldTables
from ledgerforge.plans.runlog import run_status
from tests.compare import rows_of_spark

REPORTS = {
    "daily_transaction_summary": gold.daily_transaction_summary,
    "account_balances": gold.account_balances,
    "exception_report": gold.exception_report,
    "monthly_account_change": gold.monthly_account_change,
}


def expected(table, rows):
    return rows_of_spark(REPORTS[table](rows if table == "exception_report" else rows.where("is_valid_record")))


def published(tables):
    return {table: rows_of_spark(tables.read(table).select(REPORTS[table](tables.rows).columns)) for table in REPORTS}


def test_tables_follow_the_batches_taken_in(spark, data_root, scratch):
    path = os.path.join(scratch, "silver")
    silver(spark, os.path.join(data_root, "odd")).write.parquet(path)
    rows = spark.read.parquet(path)
    early, late = rows.where("batch_date < '2026-04-01'"), rows.where("batch_date >= '2026-04-01'")
    assert early.count() and late.count()
    tables = GoldTables(spark, os.path.join(scratch, "gold"))
    tables.rows = rows
    with pytest.raises(LookupError):
        tables.read("account_balances")
    tables.take(early)
    assert published(tables) == {table: expected(table, early) for table in REPORTS}
    tables.take(late)
    whole = {table: expected(table, rows) for table in REPORTS}
    assert published(tables) == whole

    broken = early.withColumn("account_id", F.when(F.col("account_id").isNotNull(), F.raise_error(F.lit("no such disk"))))
    with pytest.raises(Exception, match="no such disk"):
        tables.take(broken)
    assert published(tables) == whole

    # The early batches come again without the rows of their largest accounts: what they added before goes.
    corrected = early.where("account_id > 'A0000000001'")
    tables.take(corrected)
    assert published(tables) == {table: expected(table, corrected.unionByName(late)) for table in REPORTS}
    assert [r.status for r in run_status(tables.log.events()).orderBy("run_id").collect()] == ["Success", "Success", "Failed", "Success"]


def test_a_repeated_month_changes_nothing(spark, data_root):
    runs = gold_publish_run(spark, os.path.join(data_root, "sf0.001")).orderBy("run_no").collect()
    assert [r.run_no for r in runs] == list(range(1, len(runs) + 1)) and len(runs) > 2
    assert runs[-1].batch_month == runs[0].batch_month and runs[-1].n_batches == runs[0].n_batches
    assert runs[-1][3:] == runs[-2][3:] and runs[0].n_days < runs[-2].n_days


def test_files_held_by_others(spark):
    day = dt.date(2026, 5, 1)
    files = {"a": "xxy", "b": "xyx", "c": "xy", "d": "xxyz", "e": "q", "f": "xxx", "g": "n", "h": "e"}
    fields = {"n": None, "e": ""}  # one NULL, one empty: the same content
    lines = [(name, day, *[fields.get(line, line)] * 6) for name, held in files.items() for line in held]
    schema = "source_file string, batch_date date, transaction_id string, account_id string, created_date string, amount string, currency string, transaction_type string"
    contents = file_contents(spark.createDataFrame(lines, schema)).cache()
    found = {(r.file_path, r.contained_in, r.n_lines, r.n_other_lines) for r in contained_files(contents).collect()}
    assert found == {
        (one, two, len(files[one]), len(files[two]))
        for one, two in ["ab", "ba", "ad", "bd", "ca", "cb", "cd", "gh", "hg"]
    }
    assert contained_files(contents.limit(0)).count() == 0
