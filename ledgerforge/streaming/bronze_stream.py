"""Continuous Bronze ingestion driven by file-arrival notifications.

Delivered files are announced by arrival records (file_path, batch_date,
delivered_at) appended to a notification folder, the way object-store event
notifications are usually landed; the stream reads that folder, so it sees
every file whatever its name (Spark's file listing would skip names starting
with '_' or '.').  Each micro-batch records its arrivals under its epoch id,
then commits every batch day whose expected files (from the delivery
manifest) have all arrived and which is not committed yet, using the normal
batch ingest.  Progress lives in the stream checkpoint plus the arrival and
commit records, all idempotent per epoch, so a stop and restart neither skips
nor repeats a file or a batch.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ledgerforge.sources.csv_ingest import ingest_batches
from ledgerforge.sources.paths import exists

ARRIVAL_SCHEMA = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("batch_date", T.DateType()),
        T.StructField("delivered_at", T.TimestampType()),
    ]
)
COMMIT_SCHEMA = "batch_date date, status string, reason string, source_count bigint"


def _read_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    if not exists(path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


class BronzeStream:
    """Arrival-driven ingest of complete batches; see the module docstring."""

    def __init__(
        self, spark: SparkSession, notifications: str, manifest: DataFrame, landing_root: str, bronze_root: str,
        state_root: str, path_prefix: str | None = None,
    ):
        self.spark = spark
        self.notifications = notifications
        self.expected = manifest.select("file_path", "batch_date")
        self.landing_root = landing_root
        self.bronze_root = bronze_root
        self.state_root = state_root
        self.path_prefix = path_prefix

    @property
    def arrivals_path(self) -> str:
        return os.path.join(self.state_root, "arrived")

    @property
    def commits_path(self) -> str:
        return os.path.join(self.state_root, "committed")

    def commits(self) -> DataFrame:
        return _read_or_empty(self.spark, self.commits_path, COMMIT_SCHEMA)

    def _process(self, arrivals: DataFrame, epoch_id: int) -> None:
        spark = arrivals.sparkSession
        # Batch days with an arrival in this micro-batch; only they can become complete now.
        touched = [r["batch_date"] for r in arrivals.select("batch_date").distinct().collect()]
        if not touched:
            return
        (
            arrivals.select("file_path", "batch_date", F.col("batch_date").alias("_batch"), F.lit(epoch_id).alias("_epoch"))
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("_batch", "_epoch").parquet(self.arrivals_path)
        )
        arrived = (
            spark.read.parquet(self.arrivals_path).where(F.col("_batch").isin(*touched))
            .select("file_path", F.lit(True).alias("_arrived")).distinct()
        )
        status = (
            self.expected.where(F.col("batch_date").isin(*touched))
            .join(arrived, "file_path", "left")
            .groupBy("batch_date")
            .agg(F.count_if(F.col("_arrived").isNull()).alias("missing"))
        )
        done = self.commits().where(F.col("batch_date").isin(*touched)).select("batch_date")
        ready = [r["batch_date"] for r in status.where("missing = 0").join(done, "batch_date", "left_anti").collect()]
        if not ready:
            return
        report = ingest_batches(spark, self.landing_root, self.bronze_root, ready, path_prefix=self.path_prefix)
        spark.createDataFrame(
            [(b.batch_date, b.status, b.reason, b.source_count) for b in report.batches], COMMIT_SCHEMA
        ).write.mode("overwrite").parquet(os.path.join(self.commits_path, f"epoch={epoch_id}"))

    def start(self, checkpoint: str, available_now: bool = True) -> StreamingQuery:
        stream = self.spark.readStream.schema(ARRIVAL_SCHEMA).parquet(self.notifications)
        writer = stream.writeStream.foreachBatch(self._process).option("checkpointLocation", checkpoint)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
        return writer.start()
