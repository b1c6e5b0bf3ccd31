"""The delivery manifest of transaction files and the Bronze rows it implies.

``landing_files`` lists every delivered file with its batch day and first
line; ``raw_transactions`` holds each file's data lines.  A directory ingest
takes the files of a batch folder whose name ends exactly in ``.csv`` (hidden
and underscore names included) and refuses the whole batch if any taken file
is empty or has a wrong header.  The functions here apply those rules to the
manifest as DataFrame operations, so the Bronze rows a load would store can be
derived without touching the files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerforge.functions.parsing import empty_as_null
from ledgerforge.schemas import RAW_FIELDS, TRANSACTION_HEADER

BOM = "﻿"


def file_name(path: Column) -> Column:
    """Last segment of a path (a plain split, no regular expression: it runs per line)."""
    return F.substring_index(path, "/", -1)


def is_taken(path: Column) -> Column:
    """A directory ingest takes files whose name ends exactly in '.csv' (case-sensitive)."""
    return file_name(path).endswith(".csv")


def header_without_bom(header: Column) -> Column:
    return F.when(header.startswith(BOM), F.substr(header, F.lit(2))).otherwise(header)


def header_verdict_columns(header: Column) -> dict[str, Column]:
    """has_bom, header_ok and reason for a file's first line (NULL means a zero-byte file)."""
    ok = F.coalesce(header_without_bom(header) == F.lit(TRANSACTION_HEADER), F.lit(False))
    return {
        "has_bom": F.coalesce(header.startswith(BOM), F.lit(False)),
        "header_ok": ok,
        "reason": F.when(header.isNull(), F.lit("EMPTY_FILE"))
        .when(~ok, F.lit("HEADER_MISMATCH")),
    }


def csv_header_check(landing_files: DataFrame) -> DataFrame:
    """One verdict per delivered file on whether its header is the exact transaction header."""
    return landing_files.select(
        "file_path", "batch_date", *[c.alias(n) for n, c in header_verdict_columns(F.col("header")).items()]
    )


def batch_file_selection(landing_files: DataFrame) -> DataFrame:
    """Per batch day: files delivered, files a directory ingest takes, bad taken files, loadable."""
    verdicts = landing_files.select(
        "batch_date",
        is_taken(F.col("file_path")).alias("taken"),
        header_verdict_columns(F.col("header"))["header_ok"].alias("header_ok"),
    )
    return (
        verdicts.groupBy("batch_date")
        .agg(
            F.count(F.lit(1)).alias("n_files"),
            F.count_if("taken").alias("n_taken"),
            F.count_if(F.col("taken") & ~F.col("header_ok")).alias("n_bad"),
        )
        .withColumn("loadable", (F.col("n_taken") > 0) & (F.col("n_bad") == 0))
    )


def taken_files_of_loadable_batches(landing_files: DataFrame) -> DataFrame:
    """file_path and batch_date of every taken file whose batch may be loaded."""
    loadable = batch_file_selection(landing_files).where("loadable").select("batch_date")
    taken = landing_files.where(is_taken(F.col("file_path"))).select("file_path", "batch_date")
    return taken.join(loadable, "batch_date", "left_semi")


def bronze_rows(landing_files: DataFrame, raw_transactions: DataFrame) -> DataFrame:
    """The rows a directory ingest stores: data lines of taken files in loadable batches.

    Fields keep their text; an empty field becomes NULL, as the CSV reader
    yields it.  The file manifest is one row per file, far smaller than the
    lines, so the planner broadcasts it when its measured size allows.
    """
    files = taken_files_of_loadable_batches(landing_files)
    lines = raw_transactions.select("source_file", "line_no", *RAW_FIELDS)
    joined = lines.join(files, lines["source_file"] == files["file_path"], "inner")
    return joined.select(
        *[empty_as_null(F.col(c)).alias(c) for c in RAW_FIELDS],
        F.col("source_file"),
        F.col("batch_date"),
        F.col("line_no"),
    )


def bronze_batch_inventory(bronze: DataFrame) -> DataFrame:
    """Batches present in Bronze with distinct files, rows and NULL-id rows."""
    return bronze.groupBy("batch_date").agg(
        F.count_distinct("source_file").alias("n_files"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("transaction_id").isNull()).alias("n_null_ids"),
    )
