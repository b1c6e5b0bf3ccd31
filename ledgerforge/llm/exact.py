"""Exact duplicates by naming blocks of text, then pairs of names, with integers."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerforge.llm.tables import text_or_empty, written

BLOCK_BYTES = 16_384


def _named(rows: DataFrame, value: str, bucket: Callable[[Column], Column]) -> DataFrame:
    """Replace ``value`` by its name: equal values, and only those, get the same ``bucket`` and ``place``.

    ``bucket`` maps a value to an integer; ``place`` is the value's position
    among the distinct values of its bucket, in sorted order.  Nearly all
    buckets hold one value, so only the few others are sorted and looked up.
    """
    rows = rows.withColumn("bucket", bucket(rows[value]))
    distinct = rows.select("bucket", value).distinct()
    shared = written(distinct.groupBy("bucket").count().filter("count > 1").select("bucket"), "shared-buckets")
    if shared.isEmpty():
        return rows.withColumn("place", F.lit(0)).drop(value)
    places = distinct.join(shared, "bucket", "left_semi").withColumn(
        "place", F.row_number().over(Window.partitionBy("bucket").orderBy(value))
    )
    places = written(places, "block-places")
    return rows.join(places, ["bucket", value], "left").fillna(0, ["place"]).drop(value)


def exact_duplicates(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", block_bytes: int = BLOCK_BYTES,
    bucket: Callable[[Column], Column] = F.xxhash64,
) -> DataFrame:
    """Group equal texts; of each group the largest id stays.

    Texts are cut into blocks of ``block_bytes``.  Blocks are named by integers,
    then neighbouring names pair by pair, until one name stands for each text.
    Names are free of collisions, whatever ``bucket`` does.

    Returns a row per document: doc_id, keep_id, group_size, kept, text_sha256.
    NULL text equals empty text.  NULL ids never win over others; a group of
    nothing else has a NULL ``keep_id`` and keeps its rows.  Rows that repeat
    the id that stays are all marked as kept.  Other columns are left out.
    """
    content = text_or_empty(docs, text).cast("binary")
    rows = docs.select(docs[doc_id].alias("doc_id"), content.alias("content")).select(
        F.monotonically_increasing_id().alias("row"),
        "doc_id",
        F.sha2("content", 256).alias("text_sha256"),
        F.length("content").alias("bytes"),
        F.expr(
            f"transform(sequence(0, greatest(length(content) - 1, 0) div {block_bytes}), "
            f"i -> substring(content, i * {block_bytes} + 1, {block_bytes}))"
        ).alias("blocks"),
    )
    rows = rows.select("row", "doc_id", "text_sha256", "bytes", F.posexplode("blocks").alias("at", "block"))
    names = written(_named(rows, "block", bucket), "block-names")
    whole = names.filter(names["bytes"] <= block_bytes).drop("at")
    parts = names.filter(names["bytes"] > block_bytes)
    longest = parts.agg(F.max("at")).first()[0] or 0
    while longest > 0:
        name = F.struct("bucket", "place")
        pairs = parts.groupBy("row", "doc_id", "text_sha256", "bytes", F.expr("at div 2").alias("at")).agg(
            F.struct(
                F.max(F.when(F.col("at") % 2 == 0, name)).alias("left"),
                F.max(F.when(F.col("at") % 2 == 1, name)).alias("right"),
            ).alias("pair")
        )
        parts = written(_named(pairs, "pair", bucket), "pair-names")
        longest //= 2
    texts = whole.unionByName(parts.drop("at"))
    identity = ["bytes", "bucket", "place"]
    groups = texts.groupBy(identity).agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    groups = written(groups, "equal-texts")  # adaptive execution can then split the join where a group is large
    return texts.join(groups, identity).select(
        "doc_id", "keep_id", "group_size", F.expr("doc_id <=> keep_id").alias("kept"), "text_sha256"
    )
