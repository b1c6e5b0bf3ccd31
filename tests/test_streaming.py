"""Streaming jobs on a tiny hand-made Bronze feed, stopped and restarted (values made up)."""

import datetime as dt
import os
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from ledgerforge.operators import gold
from ledgerforge.operators import transactions as tx
from ledgerforge.sources.csv_ingest import BRONZE_SCHEMA
from ledgerforge.streaming import monitors, silver_stream
from ledgerforge.streaming.silver_stream import SilverStream

D1, D2 = dt.date(2026, 9, 1), dt.date(2026, 9, 2)
NOW = dt.datetime(2026, 9, 3, tzinfo=dt.timezone.utc)


def bronze(spark, rows):
    return spark.createDataFrame([(*r, NOW, d) for *r, d in rows], BRONZE_SCHEMA)


ROWS_D1_PART1 = [("T1", "A1", "2026-08-30", "10.00", "JMD", "Deposit", "f1.csv", D1),
                 ("T2", "A1", "2026-08-31", "4.00", "JMD", "Withdrawal", "f1.csv", D1)]
ROWS_D1_PART2 = [("T2", "A2", "2026-08-31", "5.00", "JMD", "Deposit", "f2.csv", D1)]
ROWS_D2 = [("T3", None, "2026-09-01", "7.50", "JMD", "Deposit", "f3.csv", D2),
           ("T4", "A2", "BadDate", "1e2", "JMD", "Transfer", "f3.csv", D2)]


def counted(df, columns):
    return Counter(tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in df.select(*columns).collect())


def test_silver_stream_waits_for_complete_batches_and_survives_restart(spark, scratch):
    feed = os.path.join(scratch, "feed")
    everything = bronze(spark, ROWS_D1_PART1 + ROWS_D1_PART2 + ROWS_D2)
    expected = everything.groupBy("batch_date").agg(F.count(F.lit(1)).alias("n_rows"))
    stream = SilverStream(spark, feed, expected, os.path.join(scratch, "silver"), os.path.join(scratch, "state"))
    checkpoint = os.path.join(scratch, "checkpoint")

    bronze(spark, ROWS_D1_PART1).write.mode("append").parquet(feed)
    stream.start(checkpoint).awaitTermination()
    assert stream.validated().count() == 0  # batch D1 is incomplete, so nothing is validated yet

    bronze(spark, ROWS_D1_PART2 + ROWS_D2).write.mode("append").parquet(feed)
    stream.start(checkpoint).awaitTermination()
    stream.start(checkpoint).awaitTermination()  # a restart with nothing new changes nothing

    columns = ["transaction_id", "batch_date", "is_valid_record", "rejection_reasons"]
    got = counted(stream.read_side("accepted").unionByName(stream.read_side("rejected")), columns)
    assert got == counted(tx.silver_transform(everything.drop("ingested_at_utc")), columns)
    assert {r.batch_date: r.reconciled for r in stream.validated().collect()} == {D1: True, D2: True}


def test_monitors_count_a_batch_once_when_its_files_are_written_again(spark, scratch, monkeypatch):
    feed, checkpoint = os.path.join(scratch, "feed"), os.path.join(scratch, "checkpoint")
    everything = bronze(spark, ROWS_D1_PART1 + ROWS_D1_PART2 + ROWS_D2)
    expected = everything.groupBy("batch_date").agg(F.count(F.lit(1)).alias("n_rows"))
    stream = SilverStream(spark, feed, expected, os.path.join(scratch, "silver"), os.path.join(scratch, "state"))
    monitored = {
        "balances": (monitors.balance_figures, monitors.current_balances),
        "rejections": (monitors.rejection_figures, monitors.current_rejections),
    }

    def follow():
        for name, (figures, _) in monitored.items():
            out, progress = os.path.join(scratch, name), os.path.join(scratch, name + "-checkpoint")
            monitors.follow_batches(stream, figures, out, progress).awaitTermination()

    bronze(spark, ROWS_D1_PART1 + ROWS_D1_PART2).write.mode("append").parquet(feed)
    stream.start(checkpoint).awaitTermination()
    follow()

    # The stream stops after it has written the second batch's files, before it records the batch.
    bronze(spark, ROWS_D2).write.mode("append").parquet(feed)
    with monkeypatch.context() as broken:
        broken.setattr(silver_stream, "DONE_SCHEMA", "no schema")
        broken.setattr(SilverStream, "validated", lambda self: spark.createDataFrame([(D1,)], "batch_date date"))
        with pytest.raises(StreamingQueryException):
            stream.start(checkpoint).awaitTermination()
    assert D2 in {r.batch_date for r in stream.read_side("accepted").select("batch_date").collect()}
    follow()
    stream.start(checkpoint).awaitTermination()
    follow()
    follow()

    balances = monitors.current_balances(spark, os.path.join(scratch, "balances"))
    assert {r.account_id: (r.balance, r.n_transactions) for r in balances.collect()} == {
        r.account_id: (r.balance, r.n_transactions) for r in gold.account_balances(stream.read_side("accepted")).collect()
    }
    assert [(r.balance, r.n_transactions) for r in balances.where("account_id IS NULL").collect()] == [(Decimal("7.50"), 1)]
    totals = monitors.current_rejections(spark, os.path.join(scratch, "rejections")).where("reason = 'TOTAL'")
    assert sorted((r.batch_date, r.n_rows) for r in totals.collect()) == [(D1, 3), (D2, 2)]
