"""Lines that several documents share, in an index that grows and shrinks by document."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerforge.llm.cuckoo import CuckooFilter
from ledgerforge.llm.tables import text_or_empty, written

SPACES = b" \t\n\x0b\x0c\r"
LEAST_CHARS = 10

_COUNTED = "line binary, documents long, first_id {id}"


def line_keys(text: bytes) -> list[bytes | None]:
    """A digest for each line: trimmed and lower-cased (A-Z); None for lines of under ``LEAST_CHARS`` characters."""
    keys = []
    for line in text.split(b"\n"):
        line = line.strip(SPACES).lower()
        long_enough = len(line) >= LEAST_CHARS and (len(line) >= 4 * LEAST_CHARS or len(line.decode()) >= LEAST_CHARS)
        keys.append(xxhash.xxh3_128_digest(line) if long_enough else None)
    return keys


def _digests(lines: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(lines), "<i8")[::2].copy()


@dataclass(frozen=True)
class LineIndex:
    """Which documents hold which lines; every change gives a new index.

    ``held`` has a row per line and document, with the number of the addition
    that brought it; ``counts`` how many documents hold each line, and the
    smallest id among them.  Each shard of lines has a cuckoo filter for each
    addition, with just the lines that it brought: a new line that no filter
    holds goes straight into ``counts``; only the others are looked up there.
    """

    held: DataFrame
    counts: DataFrame
    filters: DataFrame
    shards: int
    additions: int = 0

    @classmethod
    def empty(cls, docs: DataFrame, shards: int, doc_id: str = "doc_id") -> LineIndex:
        """An index without lines, for documents with ids like those of ``docs``."""
        spark, kind = docs.sparkSession, docs.schema[doc_id].dataType.simpleString()
        tables = (f"line binary, doc_id {kind}, addition int", _COUNTED.format(id=kind), "shard int, addition int, cells binary")
        return cls(*(spark.createDataFrame([], schema) for schema in tables), shards)

    def _shard(self) -> Column:
        return F.pmod(F.xxhash64("line"), F.lit(self.shards)).cast("int")

    def add(self, docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> LineIndex:
        """The index with the lines of ``docs``, whose ids it doesn't hold yet."""

        @F.arrow_udf("array<binary>")
        def keys(texts: pa.Array) -> pa.Array:
            found = [list({*line_keys(value.as_buffer().to_pybytes())} - {None}) for value in texts]
            return pa.array(found, pa.list_(pa.binary()))

        lines = F.explode(keys(text_or_empty(docs, text).cast("binary"))).alias("line")
        new = written(docs.select(docs[doc_id].alias("doc_id"), lines).distinct(), "held-lines")
        counted = new.groupBy("line").agg(F.count("*").alias("documents"), F.min("doc_id").alias("first_id"))

        def meet(filters: pd.DataFrame, lines: pd.DataFrame) -> pd.DataFrame:
            digests = _digests(lines["line"])
            known = np.zeros(len(lines), bool)
            for cells in filters["cells"]:
                known |= CuckooFilter.from_bytes(cells).holds(digests)
            lines = lines[["shard", "line", "documents", "first_id"]].assign(known=known, cells=None)
            if len(lines):
                cells = CuckooFilter.of(digests).to_bytes()
                shard = lines["shard"].iloc[0]
                lines = pd.concat([lines, pd.DataFrame({"shard": [shard], "cells": [cells]})], ignore_index=True)
            return lines.astype({"documents": "Int64", "first_id": "Int64" if whole else object})

        kind = docs.schema[doc_id].dataType.simpleString()
        whole = kind in ("tinyint", "smallint", "int", "bigint")
        met = (
            self.filters.groupBy("shard")
            .cogroup(counted.withColumn("shard", self._shard()).groupBy("shard"))
            .applyInPandas(meet, f"shard int, {_COUNTED.format(id=kind)}, known boolean, cells binary")
        )
        met = written(met, "met-lines")
        fresh, known = (met.filter(F.col("known") == flag).select("line", "documents", "first_id") for flag in (False, True))
        changed = self.counts.unionByName(known).groupBy("line").agg(
            F.sum("documents").alias("documents"), F.min("first_id").alias("first_id")
        )
        number = F.lit(self.additions).alias("addition")
        filters = met.filter("cells IS NOT NULL").select("shard", number, "cells")
        return LineIndex(
            self.held.unionByName(new.select("*", number)), fresh.unionByName(changed), self.filters.unionByName(filters),
            self.shards, self.additions + 1,
        )

    def remove(self, ids: DataFrame) -> LineIndex:
        """The index without the documents whose ids are in column ``doc_id`` of ``ids``."""
        gone = ids.select(F.col("doc_id").alias("gone_id")).distinct()
        kept = written(self.held.join(gone, F.expr("doc_id <=> gone_id"), "left_anti"), "held-lines")
        touched = self.held.join(gone, F.expr("doc_id <=> gone_id"), "left_semi").select("line").distinct()
        left = kept.join(touched, "line", "left_semi").groupBy("line").agg(
            F.count("*").alias("documents"), F.min("doc_id").alias("first_id")
        )
        counts = written(self.counts.join(touched, "line", "left_anti").unionByName(left), "line-counts")
        # A line leaves the filters of those additions alone that brought it, so no other line's tag is taken out.
        brought = self.held.join(touched, "line", "left_semi").select("line", "addition").distinct()
        lost = brought.join(kept, ["line", "addition"], "left_anti").withColumn("shard", self._shard())

        def forget(filters: pd.DataFrame, lines: pd.DataFrame) -> pd.DataFrame:
            digests = _digests(lines["line"])
            cells = []
            for packed in filters["cells"]:
                one = CuckooFilter.from_bytes(packed)
                one.remove(digests)
                cells.append(one.to_bytes())
            return filters.assign(cells=cells)

        key = ["shard", "addition"]
        filters = self.filters.groupBy(key).cogroup(lost.groupBy(key)).applyInPandas(forget, self.filters.schema)
        return LineIndex(kept, counts, written(filters, "line-filters"), self.shards, self.additions)

    def without_repeats(self, docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
        """``docs``, all of them in the index, with each repeated line left only in the smallest id that holds it.

        Adds ``n_lines`` and ``n_dropped``; columns of these names are replaced.
        """
        repeated = self.counts.filter("documents > 1").select("line", "first_id")
        drops = self.held.join(repeated, "line").filter("NOT doc_id <=> first_id").groupBy("doc_id").agg(
            F.collect_list("line").alias("repeats")
        )

        @F.arrow_udf("struct<text:string,n_lines:long,n_dropped:long>")
        def clean(texts: pa.Array, repeats: pa.Array) -> pa.Array:
            rows = []
            for value, drop in zip(texts, repeats):
                content = value.as_buffer().to_pybytes()
                drop = set(drop.as_py() or ())
                lines = content.split(b"\n")
                kept = [line for line, key in zip(lines, line_keys(content)) if key not in drop] if drop else lines
                rows.append((b"\n".join(kept).decode(), len(lines), len(lines) - len(kept)))
            texts, totals, dropped = zip(*rows) if rows else ((), (), ())
            return pa.StructArray.from_arrays(
                [pa.array(texts, pa.string()), pa.array(totals, pa.int64()), pa.array(dropped, pa.int64())],
                ["text", "n_lines", "n_dropped"],
            )

        drops = drops.select(F.col("doc_id").alias("__id"), F.col("repeats").alias("__repeats"))
        joined = docs.join(drops, docs[doc_id].eqNullSafe(drops["__id"]), "left")
        joined = joined.withColumn("__clean", clean(text_or_empty(docs, text).cast("binary"), "__repeats"))
        return joined.withColumns(
            {text: F.col("__clean.text"), "n_lines": F.col("__clean.n_lines"), "n_dropped": F.col("__clean.n_dropped")}
        ).drop("__clean", "__id", "__repeats")


def drop_repeated_lines(
    docs: DataFrame, documents_per_shard: int = 1000, parts: int = 2, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``docs`` with each line that several documents hold left only in the smallest id that holds it.

    Lines are compared trimmed and with A-Z lower-cased; those under 10
    characters stay.  NULL text becomes empty and counts as one empty line.
    Rows with one id are one document, and a NULL id comes after all others.
    Other columns stay; ``n_lines`` and ``n_dropped`` are added.  Documents enter
    the index in ``parts``, so that of the later ones only lines that the
    filters know are looked up; the result is the same for any number.
    """
    index = LineIndex.empty(docs, max(16, docs.count() // documents_per_shard), doc_id)
    for part in range(parts):
        index = index.add(docs.filter(F.pmod(F.xxhash64(docs[doc_id]), F.lit(parts)) == part), doc_id, text)
    return index.without_repeats(docs, doc_id, text)
