"""Packing tokenized documents into sequences of a fixed length."""

from __future__ import annotations

import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerforge.llm.bpe import SPLIT_PATTERN, read_ranks
from ledgerforge.llm.pieces import PieceCodes
from ledgerforge.llm.tables import text_or_empty, written

# Pieces that are packed together; bounds a task's memory.
PACKED_TOGETHER = 500_000
# Characters tokenized together, and pieces whose ids a task remembers.
GROUP_CHARS, REMEMBERED = 1 << 21, 100_000


@lru_cache(maxsize=2)
def _piece_codes(lines: bytes) -> PieceCodes:
    encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(lines), special_tokens={})
    return PieceCodes(
        lambda pieces: [array("I", encoding.encode_ordinary(piece)).tobytes() for piece in pieces], GROUP_CHARS, REMEMBERED
    )


def token_pieces(
    docs: DataFrame, ranks_file: str, capacity: int = 2048, end_id: int = 0, keep_ids: bool = False,
    doc_id: str = "doc_id", text: str = "text",
) -> DataFrame:
    """Each document's tokens, closed by ``end_id``, in pieces of at most ``capacity``.

    Only longer documents are cut; of their pieces the first may be shorter.
    Columns: doc_id, piece (from 0), start (the document's tokens before it),
    length, ids_crc32 (of the ids as little-endian 32-bit numbers) and, with
    ``keep_ids``, ids.  NULL text counts as empty, which leaves the end token.
    Repeated rows and NULL ids give rows of their own; other columns are left out.
    ``ranks_file`` has the byte-level vocabulary, a base64 token and its rank a line.
    """
    lines = Path(ranks_file).read_bytes()
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = _piece_codes(lines)
        for batch in batches:
            rows, owners = [], []
            for i, packed in enumerate(codes.packed(text.as_py() for text in batch.column(1))):
                packed += end
                total = len(packed) // 4
                stop = (total - 1) % capacity + 1
                start = piece = 0
                while start < total:
                    ids = packed[4 * start : 4 * stop]
                    rows.append((piece, start, stop - start, zlib.crc32(ids), *[np.frombuffer(ids, "<i4")] * keep_ids))
                    owners.append(i)
                    start, stop, piece = stop, stop + capacity, piece + 1
            kinds = [pa.int32(), pa.int64(), pa.int64(), pa.int64(), *[pa.list_(pa.int32())] * keep_ids]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(owners, pa.int64())), *map(pa.array, zip(*rows), kinds)],
                ["doc_id", "piece", "start", "length", "ids_crc32", *["ids"] * keep_ids],
            ) if rows else pa.RecordBatch.from_arrays(
                [batch.column(0).slice(0, 0), *(pa.array([], kind) for kind in kinds)],
                ["doc_id", "piece", "start", "length", "ids_crc32", *["ids"] * keep_ids],
            )
        codes.known = {}  # the worker process may live on for other tasks

    kind = docs.schema[doc_id].dataType.simpleString()
    schema = f"doc_id {kind}, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * keep_ids
    return docs.select(docs[doc_id].alias("doc_id"), text_or_empty(docs, text).alias("text")).mapInArrow(cut, schema)


def best_two_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each length, in bins of ``capacity``.

    A bin is filled greedily, longest first.  If room is left, its smallest
    item gives way to the two unpacked items that together fill the widened
    gap best, where they fill it better.
    """
    if len(lengths) and not 0 < lengths.min() <= lengths.max() <= capacity:
        raise ValueError(f"lengths must be from 1 to {capacity}")
    order = np.argsort(lengths, kind="stable")
    left = np.bincount(lengths, minlength=capacity + 1)
    next_of = np.cumsum(left)  # items of a length are taken from the end of its run in ``order``
    sizes = np.arange(capacity + 1)
    largest = np.maximum.accumulate(np.where(left > 0, sizes, 0))  # the largest unpacked length up to each size
    quick = largest.tolist()
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)

    def change(size: int, by: int) -> None:
        nonlocal largest, quick
        left[size] += by
        if left[size] == (by > 0):
            largest = np.maximum.accumulate(np.where(left > 0, sizes, 0))
            quick = largest.tolist()

    number = 0
    while quick[capacity]:
        held, room = [], capacity
        while size := quick[room]:
            held.append(size)
            room -= size
            change(size, -1)
        if room and quick[capacity]:
            gap = room + held[-1]
            one = np.flatnonzero(left[: gap + 1])
            two = largest[gap - one]
            two = np.where((two == one) & (left[one] < 2), largest[np.maximum(one - 1, 0)], two)
            filled = np.where(two > 0, one + two, 0)
            if len(one) and filled.max() > held[-1]:
                best = int(filled.argmax())
                change(held.pop(), 1)
                for size in (int(one[best]), int(two[best])):
                    held.append(size)
                    change(size, -1)
        offset = 0
        for size in held:
            next_of[size] -= 1
            item = order[next_of[size]]
            bins[item], offsets[item] = number, offset
            offset += size
        number += 1
    return bins, offsets


def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows that have a ``length``, in gapless sequences.

    The rows are dealt evenly to partitions sized by adaptive execution, each
    packed on its own: that costs a partly filled sequence or two a partition.
    Columns already named ``sequence_id`` or ``offset`` are replaced.
    """
    rows = pieces.drop("sequence_id", "offset")

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 33

        def packed(held: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            nonlocal first
            table = pa.Table.from_batches(held)
            bins, offsets = best_two_fit(table.column("length").to_numpy(), capacity)
            table = table.append_column("sequence_id", pa.array(bins + first)).append_column("offset", pa.array(offsets))
            first += int(bins.max(initial=-1)) + 1
            yield from table.to_batches(max_chunksize=100_000)

        held, count = [], 0
        for batch in batches:
            held.append(batch)
            count += batch.num_rows
            if count >= PACKED_TOGETHER:
                yield from packed(held)
                held, count = [], 0
        if count:
            yield from packed(held)

    schema = rows.schema.add("sequence_id", "long").add("offset", "long")
    return rows.hint("rebalance").mapInArrow(fill, schema)


def token_sequences(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """The packed sequences of ``pieces``, which have their ``ids``.

    Columns: sequence_id, token_ids (at most ``capacity``) and parts, in order: the doc_id,
    piece and start of each piece, and its offset and length in the sequence.
    Places are planned on the lengths alone, so that no task holds many pieces' ids.
    """
    rows = written(pieces.withColumn("piece_id", F.monotonically_increasing_id()), "token-pieces")
    places = written(pack(rows.select("piece_id", "length"), capacity), "sequence-places")
    part = F.struct("offset", "doc_id", "piece", "start", "length", "ids")
    held = rows.join(places.drop("length"), "piece_id").groupBy("sequence_id").agg(F.array_sort(F.collect_list(part)).alias("parts"))
    return held.select(
        "sequence_id", F.flatten("parts.ids").alias("token_ids"),
        F.transform("parts", lambda x: F.struct(*(x[name].alias(name) for name in ("doc_id", "piece", "start", "offset", "length")))).alias("parts"),
    )
