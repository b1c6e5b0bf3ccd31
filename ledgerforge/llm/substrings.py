"""Passages that occur more than once, within a document or across documents."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerforge.llm.tables import text_or_empty, written
from ledgerforge.llm.words import run_names, word_digests, word_names

# Words of the anchor that ends the prefix by which suffixes are told apart first.
ANCHOR_WORDS = 8


def _anchors(names: np.ndarray, window: int, anchor: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each run of ``anchor`` words, and for each window the place of its smallest such hash."""
    hashes = run_names(names, anchor)
    if len(names) < window:
        return hashes, np.zeros(0, np.int64)
    near = np.lib.stride_tricks.sliding_window_view(hashes, window - anchor + 1)
    return hashes, np.arange(len(near)) + near.argmin(axis=1)


def repeated_words(
    docs: DataFrame, window: int = 35, anchor: int = ANCHOR_WORDS, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Find the words covered by a run of ``window`` words that also starts elsewhere.

    Suffixes are split in two steps by prefixes of their own length.  The first
    prefix reaches from a suffix's start through its anchor: of the runs of
    ``anchor`` words in its first ``window``, the one with the smallest hash.
    Few places are anchors, and suffixes whose anchor occurs once are leaves.
    The others go on to prefixes of ``window`` words: such a node with two
    leaves or more is an internal one, and all its leaves are repeats.

    Prefixes of ``window`` words are the same if two hashes of 64 and 32 bits
    agree, which come from different hashes of each word; so are the rows of
    ``docs``.  Even among 10**13 windows a chance match is unlikely.

    Adds ``kept_text`` (the other words, joined by one space), ``n_words`` and
    ``n_removed`` to ``docs``; columns of these names are replaced.  NULL text
    has no words.  Of repeated rows all copies are removed, as the passages
    count wherever they stand.
    """
    docs = docs.drop("kept_text", "n_words", "n_removed")
    content = docs[doc_id], text_or_empty(docs, text)
    keyed = docs.withColumns({"__row": F.xxhash64(*content), "__also": F.hash(*content)})
    place = keyed.columns.index(text)

    def anchored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, also, hashes, places = [], [], [], []
            for row, more, value in zip(batch.column(0).to_numpy(), batch.column(1).to_numpy(), batch.column(2)):
                found, at = _anchors(word_names(value.as_buffer().to_pybytes()), window, anchor)
                at = at[np.diff(at, prepend=-1) != 0]
                rows.append(np.full(len(at), row))
                also.append(np.full(len(at), more))
                hashes.append(found[at].view(np.int64))
                places.append(at.astype(np.int32))
            if rows:
                arrays = [pa.array(np.concatenate(each)) for each in (hashes, rows, also, places)]
                yield pa.RecordBatch.from_arrays(arrays, ["anchor", "row", "also", "at"])

    content = keyed.select("__row", "__also", text_or_empty(keyed, text).cast("binary"))
    anchors = written(content.mapInArrow(anchored, "anchor long, row long, also int, at int"), "anchors")
    # Read back from a table, so that adaptive execution can split the join where an anchor is very common.
    shared = written(anchors.groupBy("anchor").count().filter("count > 1").select("anchor"), "shared-anchors")
    owner = F.col("row").alias("__open"), F.col("also").alias("__open_also")
    open_places = anchors.join(shared, "anchor").groupBy(*owner).agg(F.collect_set("at").alias("__places"))
    open_places = written(open_places, "open-suffixes")

    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Suffixes by the hashes of their first ``window`` words: one for each pair of hashes in a batch.

        Those met again in the batch are repeats already.  They go on as such,
        under hashes of their own, in runs from ``start`` to ``stop``.
        """
        for batch in batches:
            hashes, checks, owners, starts = [np.zeros(0, np.int64)], [np.zeros(0, np.int32)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            rows, also = batch.column("__row").to_numpy(), batch.column("__also").to_numpy()
            for i, (value, places) in enumerate(zip(batch.column(place), batch.column("__places"))):
                content = value.cast(pa.binary()).as_buffer().to_pybytes()
                names = word_names(content)
                at = _anchors(names, window, anchor)[1]
                start = np.flatnonzero(np.isin(at, places.values.to_numpy()))
                hashes.append(run_names(names, window)[start].view(np.int64))
                checks.append(run_names(word_digests(content), window)[start].astype(np.uint32).view(np.int32))
                owners.append(np.full(len(start), i))
                starts.append(start)
            hashes, checks, owners, starts = map(np.concatenate, (hashes, checks, owners, starts))
            order = np.lexsort((checks, hashes))
            new = np.ones(len(order), bool)
            new[1:] = (np.diff(hashes[order]) != 0) | (np.diff(checks[order]) != 0)
            first = order[new]
            count = np.diff(np.append(np.flatnonzero(new), len(order)))
            again = np.sort(order[np.repeat(count > 1, count)])
            breaks = np.flatnonzero((np.diff(starts[again]) != 1) | (np.diff(owners[again]) != 0)) + 1
            head, tail = (again[np.append(0, breaks)], again[np.append(breaks - 1, -1)]) if len(again) else (again, again)
            both = np.concatenate([first, head])
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.concatenate([hashes[first], hashes[head] + starts[head] + rows[owners[head]]])),
                    pa.array(np.concatenate([checks[first], np.zeros(len(head), np.int32)])),
                    pa.array(rows[owners[both]]),
                    pa.array(also[owners[both]]),
                    pa.array(starts[both].astype(np.int32)),
                    pa.array(np.concatenate([np.where(count > 1, -1, 0), starts[tail] + window]).astype(np.int32)),
                ],
                ["hash", "check", "row", "also", "start", "stop"],
            )

    def repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The suffixes, sorted by hashes, whose hashes another one has too, and the known repeats."""
        held = [np.zeros(0, kind) for kind in (np.int64, np.int32, np.int64, np.int32, np.int32, np.int32)]

        def found(hashes: np.ndarray, checks: np.ndarray, *others: np.ndarray) -> pa.RecordBatch:
            rows, also, starts, stops = others
            node = stops <= 0
            same = np.zeros(len(hashes) + 1, bool)
            leaves = np.flatnonzero(node)
            equal = (hashes[leaves[1:]] == hashes[leaves[:-1]]) & (checks[leaves[1:]] == checks[leaves[:-1]])
            same[leaves[1:]] |= equal
            same[leaves[:-1]] |= equal
            picked = ~node | (same[:-1] & (stops == 0))
            stops = np.where(node, starts + window, stops).astype(np.int32)
            return pa.RecordBatch.from_arrays(
                [pa.array(column[picked]) for column in (rows, also, starts, stops)], ["row", "also", "start", "stop"]
            )

        for batch in batches:
            held = [np.concatenate([old, new.to_numpy()]) for old, new in zip(held, batch.columns)]
            last = int(np.searchsorted(held[0], held[0][-1])) if len(held[0]) else 0
            yield found(*(column[:last] for column in held))
            held = [column[last:] for column in held]
        yield found(*held)

    def with_owner(found: DataFrame, how: str) -> DataFrame:
        return keyed.join(found, F.expr("__row = __open AND __also = __open_also"), how)

    leaves = with_owner(open_places, "inner").mapInArrow(
        suffixes, "hash long, check int, row long, also int, start int, stop int"
    )
    leaves = leaves.repartition("hash").sortWithinPartitions("hash", "check")
    spans = leaves.mapInArrow(repeats, "row long, also int, start int, stop int").groupBy(*owner).agg(
        F.collect_set(F.struct("start", "stop")).alias("__spans")
    )

    @F.arrow_udf("struct<kept_text:string,n_words:long,n_removed:long>")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        kept_texts, totals, removed = [], [], []
        for value, runs in zip(texts, spans):
            words = value.as_buffer().to_pybytes().split()
            kept, end = [], 0
            if runs.is_valid:
                starts, stops = (runs.values.field(name).to_numpy() for name in ("start", "stop"))
                order = np.argsort(starts)
                for start, stop in zip(starts[order].tolist(), stops[order].tolist()):
                    if start > end:
                        kept += words[end:start]
                    end = max(end, stop)
            kept += words[end:]
            kept_texts.append(b" ".join(kept).decode())
            totals.append(len(words))
            removed.append(len(words) - len(kept))
        return pa.StructArray.from_arrays(
            [pa.array(kept_texts, pa.string()), pa.array(totals, pa.int64()), pa.array(removed, pa.int64())],
            ["kept_text", "n_words", "n_removed"],
        )

    joined = with_owner(spans, "left").withColumn("__cut", cut(text_or_empty(keyed, text).cast("binary"), "__spans"))
    return joined.select("*", "__cut.*").drop("__row", "__also", "__open", "__open_also", "__spans", "__cut")
