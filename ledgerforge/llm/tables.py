"""Steps that several corpus operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerforge.session import work_root


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a table in the session's shared work folder, read back.

    Later steps then start from files that outlive executors, and steps that
    use the rows several times don't compute them again.
    """
    path = work_root(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_or_empty(docs: DataFrame, text: str = "text") -> Column:
    return F.coalesce(docs[text].cast("string"), F.lit(""))
