"""Byte-level BPE by replaying the merges over a whole set of words at once."""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterator
from functools import lru_cache
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerforge.llm.pieces import PieceCodes
from ledgerforge.llm.tables import text_or_empty

# How the vocabularies split text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Results leave a task in parts of so many rows, so that it never holds those of a whole batch.
ROWS_TOGETHER = 500


def read_ranks(lines: bytes) -> dict[bytes, int]:
    """Ranks by token, from lines of a base64 token and its rank."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines())}


class MergeReplay:
    """Applies the merges to many words in one sweep over the ranks.

    An inverted index leads from each merge to all places where two neighbours
    await it.  Merges go by rank, each in all words at once, and look again
    only at the two pairs around a merged one.  The index is built for
    ``BAND`` ranks at a time.
    """

    BAND = 1000

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.none = max(ranks.values()) + 1
        self.first = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        pairs = {
            ranks[token[:i]] * (self.none + 1) + ranks[token[i:]]: rank
            for token, rank in ranks.items()
            for i in range(1, len(token))
            if token[:i] in ranks and token[i:] in ranks
        }
        self.pairs = np.array(sorted(pairs))
        self.merged = np.array([pairs[pair] for pair in self.pairs.tolist()], np.int32)
        self.first_ranks = self._rank(self.first[:, None], self.first).ravel()  # by two bytes as one number

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each two neighbours as one token, or ``none``."""
        pair = left.astype(np.int64) * (self.none + 1) + right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.merged[at], self.none)

    def encode(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words (none of them empty) in a row, and where each word's ids end."""
        none = self.none
        size = sum(map(len, words))
        ends = np.cumsum([len(word) for word in words], dtype=np.int64)
        letters = np.frombuffer(b"".join(words), np.uint8)
        ids = np.append(self.first[letters], np.int32(none))
        after, before = np.arange(1, size + 2, dtype=np.int32), np.arange(-1, size, dtype=np.int32)
        after[ends - 1], before[ends - [len(word) for word in words]] = size, size
        awaits = np.full(size + 1, none, np.int32)
        awaits[: size - 1] = self.first_ranks[letters[:-1].astype(np.uint16) << 8 | letters[1:]]
        awaits[ends - 1] = none
        early: list[int] = []
        for low in range(0, none, self.BAND):
            high = min(low + self.BAND, none)
            found = np.flatnonzero((awaits >= low) & (awaits < high))
            found = found[np.argsort(awaits[found], kind="stable")]
            waiting, starts = np.unique(awaits[found], return_index=True)
            places = {rank: [at] for rank, at in zip(waiting.tolist(), np.split(found, starts[1:]))}
            waiting = waiting.tolist()
            while waiting:
                rank = heapq.heappop(waiting)
                at = places.pop(rank)
                at = np.unique(np.concatenate(at)) if len(at) > 1 else at[0]
                at = at[awaits[at] == rank]
                if not len(at):
                    continue
                follows = after[at[:-1]] == at[1:]
                if follows.any():  # of overlapping pairs, the first, third and so on merge
                    run = np.maximum.accumulate(np.where(np.append(False, follows), 0, np.arange(len(at))))
                    at = at[(np.arange(len(at)) - run) % 2 == 0]
                gone = after[at]
                beyond = after[gone]
                ids[at], awaits[gone], ids[gone] = rank, none, -1
                after[at], before[beyond] = beyond, at
                left = before[at]
                at = np.concatenate([left[left < size], at])
                new = self._rank(ids[at], ids[after[at]])
                awaits[at] = new
                early += at[new < rank].tolist()
                soon = np.flatnonzero((new > rank) & (new < high))
                if len(soon):
                    soon = soon[np.argsort(new[soon], kind="stable")]
                    ranks, starts = np.unique(new[soon], return_index=True)
                    for later, more in zip(ranks.tolist(), np.split(at[soon], starts[1:])):
                        if later not in places:
                            heapq.heappush(waiting, later)
                            places[later] = []
                        places[later].append(more)
        kept = ids[:-1] >= 0
        out, stops = ids[:-1][kept], np.cumsum(kept)[ends - 1]
        if not early:
            return out, stops
        # A merge made a pair of a lower rank, which goes before the word's other merges.
        parts = np.split(out, stops[:-1])
        for i in np.unique(np.searchsorted(ends, early, side="right")).tolist():
            parts[i] = np.array(self.encode_word(words[i]))
        return np.concatenate(parts), np.cumsum([len(part) for part in parts])

    def encode_word(self, word: bytes) -> list[int]:
        """One word's ids, by its lowest merge again and again."""
        parts = [word[i : i + 1] for i in range(len(word))]
        while True:
            ranks = [self.ranks.get(a + b, self.none) for a, b in zip(parts, parts[1:])]
            if min(ranks, default=self.none) == self.none:
                return [self.ranks[part] for part in parts]
            i = ranks.index(min(ranks))
            parts[i : i + 2] = [parts[i] + parts[i + 1]]


@lru_cache(maxsize=2)
def _piece_codes(lines: bytes, pattern: str) -> PieceCodes:
    replay, split = MergeReplay(read_ranks(lines)), regex.compile(pattern)

    def encode(pieces: list[str]) -> list[bytes]:
        words, counts = [], []
        for piece in pieces:
            found = split.findall(piece)
            words += found
            counts.append(len(found))
        if not words:
            return [b""] * len(pieces)
        ids, ends = replay.encode([word.encode() for word in words])
        packed = ids.astype("<u4").tobytes()
        ends = (4 * np.append(0, ends)[np.append(0, np.cumsum(counts))]).tolist()
        return [packed[start:end] for start, end in zip(ends, ends[1:])]

    return PieceCodes(encode)


@lru_cache(maxsize=2)
def _tokens(lines: bytes) -> dict[int, bytes]:
    return {rank: token for token, rank in read_ranks(lines).items()}


def bpe_encode(
    docs: DataFrame, ranks_file: str, text: str = "text", ids: str = "token_ids", pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Add each text's token ids, as ``array<int>`` in column ``ids``.

    A word's ids depend on the word alone, so each task replays the merges over
    the distinct new words of its share of the corpus; no row is shuffled.
    NULL and empty texts get an empty array.  A column already named like
    ``ids`` is replaced; others, repeated rows and NULLs stay as they are.
    """
    lines = Path(ranks_file).read_bytes()

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codes = _piece_codes(lines, pattern)
        for batch in batches:
            for packed in batched(codes.packed(text.as_py() for text in batch), ROWS_TOGETHER):
                offsets = np.cumsum([0, *map(len, packed)]) // 4
                values = pa.Array.from_buffers(pa.int32(), int(offsets[-1]), [None, pa.py_buffer(b"".join(packed))])
                yield pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
        codes.known = {}  # the worker process may live on for other tasks

    return docs.withColumn(ids, encode(text_or_empty(docs, text)))


def bpe_decode(df: DataFrame, ranks_file: str, ids: str = "token_ids", decoded: str = "decoded") -> DataFrame:
    """Add the bytes that each row's token ids stand for, in column ``decoded``.

    NULL ids give NULL.  An id outside the vocabulary fails the job.
    """
    lines = Path(ranks_file).read_bytes()

    @F.arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        token = _tokens(lines).__getitem__
        for batch in batches:
            for rows in batched(batch, ROWS_TOGETHER):
                yield pa.array(
                    [None if not row.is_valid else b"".join(map(token, row.values.to_numpy().tolist())) for row in rows],
                    pa.binary(),
                )

    return df.withColumn(decoded, decode(df[ids]))
