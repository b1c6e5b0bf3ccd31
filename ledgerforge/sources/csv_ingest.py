"""Bronze ingestion of delivered transaction CSV files.

A run loads one or more batch days.  For each day it takes every file below
``<landing_root>/<yyyy-mm-dd>/`` (sub-folders included) whose name ends
exactly in ``.csv``, checks every taken file's header before anything is
written, and refuses a batch that has no taken file, an empty file or a bad
header.  Loadable batches are read with a declared all-string schema (no
inference), get lineage columns, and are first written aside.  The rows stored
there are counted back per batch and compared with the rows read; only batches
whose counts agree replace their own ``BatchDate=yyyy-mm-dd`` folder.  Others
keep what they held, and a mismatch fails the run once the rest is loaded.

Headers are read by a distributed task per group of files that opens each
file and reads only its first line, so the check costs one small read per
file, not a scan.  Spark's file sources skip names starting with ``_`` or
``.``; such files are still delivered data here, so they are parsed by a
small Arrow-batched reader in the same job and unioned with the rest.
"""

from __future__ import annotations

import csv
import datetime as dt
import io
import os
import re
import sys
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerforge.functions.parsing import path_of_uri
from ledgerforge.schemas import RAW_FIELDS, RAW_TRANSACTION_SCHEMA
from ledgerforge.session import work_root
from ledgerforge.sources.landing import header_verdict_columns
from ledgerforge.sources.paths import absolute, filesystem, local_path

# Functions of this module run inside tasks; ship them by value so executors
# need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PARTITION_COLUMN = "BatchDate"


def list_taken_files(batch_dir: str) -> list[str]:
    """Files below a batch folder, recursively, whose name ends exactly in '.csv'."""
    from pyarrow import fs

    fsys, root = filesystem(batch_dir)
    info = fsys.get_file_info(root)
    if info.type != fs.FileType.Directory:
        return [batch_dir] if info.type == fs.FileType.File else []
    found = fsys.get_file_info(fs.FileSelector(root, recursive=True))
    taken = [f.path for f in found if f.type == fs.FileType.File and f.base_name.endswith(".csv")]
    return sorted(taken)


def hidden_by_spark(path: str) -> bool:
    """Spark's file listing skips names starting with '_' or '.'."""
    name = os.path.basename(path)
    return name.startswith("_") or name.startswith(".")


HEADER_SCHEMA = T.StructType([T.StructField("file_path", T.StringType()), T.StructField("header", T.StringType())])


def _read_headers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        headers = []
        for path in batch["file_path"]:
            fsys, local = filesystem(path)
            with fsys.open_input_stream(local) as stream:
                line = next(_text_lines(stream), None)
            headers.append(line if line is None else line.removesuffix("\n"))
        yield pd.DataFrame({"file_path": batch["file_path"], "header": headers})


def file_headers(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """First line of each file (NULL for a zero-byte file), read by distributed tasks."""
    files = spark.createDataFrame([(p,) for p in paths], "file_path string")
    slices = max(1, min(len(paths), spark.sparkContext.defaultParallelism * 4))
    return files.repartition(slices).mapInPandas(_read_headers, HEADER_SCHEMA)


PARSED_SCHEMA = T.StructType(
    [*RAW_TRANSACTION_SCHEMA.fields, T.StructField("_path", T.StringType())]
)


def _text_lines(stream) -> Iterator[str]:
    """Lines of a UTF-8 byte stream, read in bounded chunks; like Spark's reader it ends them at LF, CR or both."""
    return io.TextIOWrapper(stream, encoding="utf-8", errors="replace", newline=None)


def _parse_csv_files(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Parse files as Spark's CSV reader does: header skipped, empty field NULL, short rows
    padded, extra fields dropped, blank lines skipped.  Files are streamed in chunks and
    emitted in bounded batches, so file size does not bound memory."""
    width = len(RAW_FIELDS)
    csv.field_size_limit(sys.maxsize)
    for batch in batches:
        for path in batch["file_path"]:
            fsys, local = filesystem(path)
            with fsys.open_input_stream(local) as stream:
                rows: list[list] = []
                for i, line in enumerate(_text_lines(stream)):
                    # One record per line, like Spark's reader, which splits files at line breaks.
                    record = next(csv.reader([line.rstrip("\n")]), None)
                    if i == 0 or not record:
                        continue
                    values = [v if v != "" else None for v in record[:width]]
                    values += [None] * (width - len(values))
                    rows.append(values + [path])
                    if len(rows) >= 10000:
                        yield pd.DataFrame(rows, columns=PARSED_SCHEMA.fieldNames())
                        rows = []
                if rows:
                    yield pd.DataFrame(rows, columns=PARSED_SCHEMA.fieldNames())


def read_transaction_csv(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """The six raw fields plus ``_path`` for the given files, values exactly as delivered."""
    visible = [p for p in paths if not hidden_by_spark(p)]
    hidden = [p for p in paths if hidden_by_spark(p)]
    parts = []
    if visible:
        parts.append(
            spark.read.schema(RAW_TRANSACTION_SCHEMA)
            .option("header", True)
            .option("escape", '"')
            .csv([re.sub(r"([\\{}\[\]*?])", r"\\\1", p) for p in visible])  # names, not patterns
            .select(*RAW_FIELDS, path_of_uri(F.col("_metadata.file_path")).alias("_path"))
        )
    if hidden:
        files = spark.createDataFrame([(p,) for p in hidden], "file_path string").repartition(len(hidden))
        parts.append(files.mapInPandas(_parse_csv_files, PARSED_SCHEMA))
    if not parts:
        return spark.createDataFrame([], PARSED_SCHEMA)
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


@dataclass
class BatchResult:
    batch_date: dt.date
    status: str
    reason: str | None = None
    n_files: int = 0
    source_count: int | None = None
    written_count: int | None = None


@dataclass
class IngestReport:
    batches: list[BatchResult] = field(default_factory=list)

    @property
    def failed(self) -> list[BatchResult]:
        return [b for b in self.batches if b.status != "LOADED"]


class CountMismatch(RuntimeError):
    """Some batches stored other numbers of rows than were read; ``report`` has every batch's outcome."""

    def __init__(self, report: IngestReport, days: Sequence[dt.date]):
        super().__init__(f"written row count differs from source count for batches {[d.isoformat() for d in days]}")
        self.report = report


def batch_dir(landing_root: str, batch_date: dt.date) -> str:
    return os.path.join(landing_root, batch_date.isoformat())


def ingest_batches(
    spark: SparkSession,
    landing_root: str,
    bronze_root: str,
    batch_dates: Iterable[dt.date],
    path_prefix: str | None = None,
) -> IngestReport:
    """Ingest the given batch days into ``bronze_root``; see the module docstring.

    ``path_prefix`` is removed from the recorded ``source_file`` so lineage
    shows the path relative to the storage root, as in the delivery manifest.
    """
    report = IngestReport()
    landing_root = absolute(landing_root)
    files_by_batch = {d: list_taken_files(batch_dir(landing_root, d)) for d in sorted(set(batch_dates))}
    all_files = [p for paths in files_by_batch.values() for p in paths]
    verdicts = {}
    if all_files:
        checked = file_headers(spark, all_files).select("file_path", header_verdict_columns(F.col("header"))["reason"].alias("reason"))
        verdicts = {row["file_path"]: row["reason"] for row in checked.where(F.col("reason").isNotNull()).collect()}

    loadable: dict[dt.date, list[str]] = {}
    for day, paths in files_by_batch.items():
        if not paths:
            report.batches.append(BatchResult(day, "FAILED", "NO_FILES"))
            continue
        bad = [p for p in paths if p in verdicts]
        if bad:
            named = ", ".join(f"{verdicts[p]}: {p}" for p in bad)
            report.batches.append(BatchResult(day, "FAILED", f"BAD_FILE: {named}", len(paths)))
            continue
        loadable[day] = paths
    if not loadable:
        return report

    rows = read_transaction_csv(spark, [p for paths in loadable.values() for p in paths])
    # Batch, recorded name and rows read are worked out once per file, not at every row.
    counted = [tuple(row) for row in rows.groupBy("_path").count().collect()]
    files = spark.createDataFrame(counted, "_path string, n_rows bigint")
    # The batch is the folder below the landing root; a row of any other place fails the run.
    day = F.split_part(F.substr("_path", F.lit(len(local_path(landing_root)) + 2)), F.lit("/"), F.lit(1))
    lost = F.raise_error(F.concat(F.lit("a row belongs to no batch of this run: "), "_path")).cast("date")
    source_file = F.col("_path")
    if path_prefix:
        prefix = local_path(absolute(path_prefix))
        source_file = F.when(source_file.startswith(prefix), F.substr(source_file, F.lit(len(prefix) + 1))).otherwise(source_file)
    batch_date = F.when(day.isin([d.isoformat() for d in loadable]), day.cast("date")).otherwise(lost)
    files = files.withColumns({"batch_date": batch_date, "source_file": source_file})
    bronze = rows.join(F.broadcast(files), "_path").select(
        *RAW_FIELDS,
        "source_file",
        F.current_timestamp().alias("ingested_at_utc"),
        F.col("batch_date"),
        F.col("batch_date").alias(PARTITION_COLUMN),
    )
    days = sorted(loadable)
    source_counts = dict.fromkeys(days, 0) | {row[0]: row[1] for row in files.groupBy("batch_date").agg(F.sum("n_rows")).collect()}
    aside = work_root(spark, "bronze-aside")
    bronze.hint("rebalance", PARTITION_COLUMN).write.partitionBy(PARTITION_COLUMN).parquet(aside)
    written = written_counts(spark, aside, days)
    for d in days:
        same = source_counts[d] == written.get(d, 0)
        report.batches.append(
            BatchResult(d, "LOADED" if same else "FAILED", None if same else "COUNT_MISMATCH", len(loadable[d]), source_counts[d], written.get(d, 0))
        )
    report.batches.sort(key=lambda b: b.batch_date)
    good = [b.batch_date for b in report.batches if b.status == "LOADED"]
    _publish(spark, aside, bronze_root, [d for d in good if source_counts[d]], [d for d in good if not source_counts[d]])
    mismatched = [b.batch_date for b in report.batches if b.reason == "COUNT_MISMATCH"]
    if mismatched:
        raise CountMismatch(report, mismatched)
    return report


def _publish(spark: SparkSession, aside: str, bronze_root: str, filled: list[dt.date], empty: list[dt.date]) -> None:
    """Let the batches written aside replace theirs; those without rows leave an empty batch."""
    schema = T.StructType([*BRONZE_SCHEMA, T.StructField(PARTITION_COLUMN, T.DateType())])
    if filled:
        rows = spark.read.schema(schema).parquet(aside).where(F.col(PARTITION_COLUMN).isin(*filled))
        rows.hint("rebalance", PARTITION_COLUMN).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
            PARTITION_COLUMN
        ).parquet(bronze_root)
    for d in empty:
        spark.createDataFrame([], BRONZE_SCHEMA).write.mode("overwrite").parquet(
            os.path.join(bronze_root, f"{PARTITION_COLUMN}={d.isoformat()}")
        )


def written_counts(spark: SparkSession, root: str, days: Sequence[dt.date]) -> dict[dt.date, int]:
    """Stored rows per batch folder, counted back from the files."""
    schema = T.StructType([*BRONZE_SCHEMA, T.StructField(PARTITION_COLUMN, T.DateType())])
    stored = spark.read.schema(schema).parquet(root).where(F.col(PARTITION_COLUMN).isin(*days))
    return {row[PARTITION_COLUMN]: row["count"] for row in stored.groupBy(PARTITION_COLUMN).count().collect()}


BRONZE_SCHEMA = T.StructType(
    [
        *RAW_TRANSACTION_SCHEMA.fields,
        T.StructField("source_file", T.StringType()),
        T.StructField("ingested_at_utc", T.TimestampType()),
        T.StructField("batch_date", T.DateType()),
    ]
)


def read_bronze(spark: SparkSession, bronze_root: str, batch_date: dt.date | None = None) -> DataFrame:
    """Bronze rows of all batches, or of one batch (its folder only)."""
    if batch_date is not None:
        path = os.path.join(bronze_root, f"{PARTITION_COLUMN}={batch_date.isoformat()}")
        return spark.read.schema(BRONZE_SCHEMA).parquet(path)
    return spark.read.option("basePath", bronze_root).parquet(bronze_root).select(*BRONZE_SCHEMA.fieldNames())
