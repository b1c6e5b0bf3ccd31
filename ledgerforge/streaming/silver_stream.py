"""Continuous Silver validation of complete Bronze batches.

Bronze rows arrive as a stream.  Duplicate counts span a whole batch, so a
batch is validated only once all its rows are present: each micro-batch
stores its rows in an inbox under its epoch id, and a batch is complete when
its inbox row count reaches the count the Bronze load verified for it (the
Bronze control counts).  Complete, not yet validated batches are validated
together, both sides are written per batch (``accepted/BatchDate=...`` and
``rejected/BatchDate=...``), counts are reconciled and the batch is recorded
as done.  Everything is keyed by epoch or batch and overwritten on replay,
so a restart neither skips nor repeats a batch.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerforge.operators import transactions as tx
from ledgerforge.schemas import SILVER_COLUMNS
from ledgerforge.sources.csv_ingest import BRONZE_SCHEMA
from ledgerforge.streaming.bronze_stream import _read_or_empty

DONE_SCHEMA = "batch_date date, input_count bigint, accepted_count bigint, rejected_count bigint, reconciled boolean"


class SilverStream:
    def __init__(self, spark: SparkSession, bronze_feed: str, expected_counts: DataFrame, silver_root: str, state_root: str):
        self.spark = spark
        self.bronze_feed = bronze_feed
        self.expected = expected_counts.select("batch_date", F.col("n_rows").alias("_expected"))
        self.silver_root = silver_root
        self.state_root = state_root

    def side_path(self, side: str) -> str:
        return os.path.join(self.silver_root, side)

    @property
    def done_path(self) -> str:
        return os.path.join(self.state_root, "validated")

    def validated(self) -> DataFrame:
        return _read_or_empty(self.spark, self.done_path, DONE_SCHEMA)

    def _process(self, rows: DataFrame, epoch_id: int) -> None:
        spark = rows.sparkSession
        # Batches present in this micro-batch (one row per batch day reaches the driver).
        touched = [r["batch_date"] for r in rows.select("batch_date").distinct().collect()]
        if not touched:
            return
        inbox_path = os.path.join(self.state_root, "inbox")
        (
            rows.withColumn("_batch", F.col("batch_date")).withColumn("_epoch", F.lit(epoch_id))
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("_batch", "_epoch").parquet(inbox_path)
        )
        inbox = spark.read.parquet(inbox_path).where(F.col("_batch").isin(*touched)).select(*BRONZE_SCHEMA.fieldNames())
        present = inbox.groupBy("batch_date").agg(F.count(F.lit(1)).alias("_present"))
        complete = present.join(self.expected, "batch_date").where(F.col("_present") == F.col("_expected"))
        done_before = self.validated().where(F.col("batch_date").isin(*touched)).select("batch_date")
        ready = [r["batch_date"] for r in complete.join(done_before, "batch_date", "left_anti").collect()]
        if not ready:
            return
        silver = tx.silver_transform(inbox.where(F.col("batch_date").isin(*ready))).withColumn(
            "BatchDate", F.col("batch_date")
        )
        accepted, rejected = tx.split_accepted_rejected(silver)
        for side, df in (("accepted", accepted), ("rejected", rejected)):
            (
                df.hint("rebalance", "BatchDate").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
                .partitionBy("BatchDate").parquet(self.side_path(side))
            )
        written = {}
        for side in ("accepted", "rejected"):
            stored = spark.read.parquet(self.side_path(side)).where(F.col("BatchDate").isin(*ready))
            written[side] = {r["BatchDate"]: r["count"] for r in stored.groupBy("BatchDate").count().collect()}
        inputs = {r["batch_date"]: r["_present"] for r in complete.where(F.col("batch_date").isin(*ready)).collect()}
        done = []
        for d in ready:
            a, j = written["accepted"].get(d, 0), written["rejected"].get(d, 0)
            done.append((d, inputs[d], a, j, inputs[d] == a + j))
        bad = [d for d, *_, ok in done if not ok]
        if bad:
            raise ValueError(f"count reconciliation failed for batches {bad}")
        spark.createDataFrame(done, DONE_SCHEMA).write.mode("overwrite").parquet(
            os.path.join(self.done_path, f"epoch={epoch_id}")
        )

    def start(self, checkpoint: str, available_now: bool = True) -> StreamingQuery:
        stream = self.spark.readStream.schema(BRONZE_SCHEMA).parquet(self.bronze_feed)
        writer = stream.writeStream.foreachBatch(self._process).option("checkpointLocation", checkpoint)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
        return writer.start()

    def read_side(self, side: str, batch_dates: list | None = None) -> DataFrame:
        """Accepted or rejected rows, of the given batches or of all."""
        rows = self.spark.read.parquet(self.side_path(side))
        if batch_dates is not None:
            rows = rows.where(F.col("BatchDate").isin(*batch_dates))
        return rows.select(*SILVER_COLUMNS)
