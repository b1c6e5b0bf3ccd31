"""Monitors that follow the Silver stream batch by batch.

Both read the stream's record of validated batches, not its Silver files: a
batch is recorded once, whereas its files are written again when the stream
stops before recording it.  Each batch's figures are stored under its day and
overwritten when it is measured again, so a batch counts once however often a
monitor or the Silver stream restarts.  Rows are aggregated within their batch
before anything is stored, and current values are sums over those figures.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerforge.operators.gold import signed_amount
from ledgerforge.streaming.silver_stream import DONE_SCHEMA, SilverStream


def rejection_figures(silver: SilverStream, batch_dates: list) -> DataFrame:
    """Rows per batch and reason code, plus a 'TOTAL' row per batch (all Silver rows)."""
    rows = silver.read_side("accepted", batch_dates).unionByName(silver.read_side("rejected", batch_dates))
    reasons = F.concat(F.col("rejection_reasons"), F.array(F.lit("TOTAL")))
    return (
        rows.select("batch_date", F.explode(reasons).alias("reason"))
        .groupBy("batch_date", "reason")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )


def balance_figures(silver: SilverStream, batch_dates: list) -> DataFrame:
    """Balance, count and first/last day that each batch's accepted rows give per account."""
    return silver.read_side("accepted", batch_dates).groupBy("batch_date", "account_id").agg(
        F.sum(signed_amount()).cast("decimal(38,2)").alias("balance"),
        F.count(F.lit(1)).alias("n_transactions"),
        F.min("created_date").alias("first_date"),
        F.max("created_date").alias("last_date"),
    )


def follow_batches(
    silver: SilverStream, figures: Callable[[SilverStream, list], DataFrame], output: str, checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Store the ``figures`` of each validated batch in ``output``, as the Silver stream records it."""

    def measure(records: DataFrame, epoch_id: int) -> None:
        # One row per batch day reaches the driver.
        days = [row["batch_date"] for row in records.select("batch_date").distinct().collect()]
        if days:
            (
                figures(silver, days).withColumn("_batch", F.col("batch_date"))
                .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("_batch").parquet(output)
            )

    records = silver.spark.readStream.schema(DONE_SCHEMA).option("recursiveFileLookup", "true").parquet(silver.done_path)
    writer = records.writeStream.foreachBatch(measure).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def current_rejections(spark: SparkSession, output: str) -> DataFrame:
    """Rejection counts of all batches measured so far."""
    return spark.read.parquet(output).select("batch_date", "reason", "n_rows")


def current_balances(spark: SparkSession, output: str) -> DataFrame:
    """Account balances over all batches measured so far."""
    return spark.read.parquet(output).groupBy("account_id").agg(
        F.sum("balance").cast("decimal(38,2)").alias("balance"),
        F.sum("n_transactions").alias("n_transactions"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
    )
