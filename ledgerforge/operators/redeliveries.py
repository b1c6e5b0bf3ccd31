"""Delivered files whose whole content another file holds too."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerforge.schemas import RAW_FIELDS


def file_contents(bronze: DataFrame) -> DataFrame:
    """How often each file holds each line, by the text of its fields; NULL and '' are the same."""
    content = F.to_json(F.array(*[F.coalesce(F.col(name), F.lit("")) for name in RAW_FIELDS]))
    return bronze.groupBy("source_file", content.alias("content")).agg(
        F.count(F.lit(1)).alias("n"), F.min("batch_date").alias("batch_date")
    )


def contained_files(contents: DataFrame) -> DataFrame:
    """Pairs of files where the second holds every line of the first at least as often.

    Files aren't compared with all others.  A file can only be contained in
    those that hold its rarest line, the one that the fewest files have; most
    files have a line of their own and drop out there.  Only the pairs left are
    compared line by line.  ``contents`` is read several times and should be
    stored.
    """
    files = contents.groupBy("source_file").agg(
        F.min("batch_date"), F.sum("n").alias("n_lines"), F.count(F.lit(1)).alias("n_contents")
    )
    spread = contents.groupBy("content").agg(F.count(F.lit(1)).alias("n_files"))
    rarest = (
        contents.join(spread, "content")
        .groupBy(F.col("source_file").alias("file_path"))
        .agg(F.min(F.struct("n_files", "content", "n")).alias("rarest"))
        .where("rarest.n_files > 1")
        .select("file_path", F.col("rarest.content").alias("content"), F.col("rarest.n").alias("n_least"))
    )
    pairs = rarest.join(contents, "content").where("n >= n_least AND source_file != file_path").select(
        "file_path", F.col("source_file").alias("contained_in")
    )
    first = files.toDF("file_path", "batch_date", "n_lines", "n_contents")
    second = files.toDF("contained_in", "other_batch_date", "n_other_lines", "n_other_contents")
    pairs = pairs.join(first, "file_path").join(second, "contained_in").where(
        "n_lines <= n_other_lines AND n_contents <= n_other_contents"
    )
    own = contents.select(F.col("source_file").alias("file_path"), "content", F.col("n").alias("n_own"))
    other = contents.select(F.col("source_file").alias("contained_in"), "content", F.col("n").alias("n_other"))
    columns = ["file_path", "contained_in", "batch_date", "other_batch_date", "n_lines", "n_other_lines"]
    shared = pairs.join(own, "file_path").join(other, ["contained_in", "content"]).where("n_other >= n_own")
    return shared.groupBy(*columns, "n_contents").agg(F.count(F.lit(1)).alias("n_shared")).where(
        "n_shared = n_contents"
    ).select(*columns)
