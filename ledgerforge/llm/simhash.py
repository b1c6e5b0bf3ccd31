"""Near duplicates by SimHash fingerprints, found through Golay codewords."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerforge.llm.components import connected_components
from ledgerforge.llm.tables import text_or_empty, written
from ledgerforge.llm.words import word_blocks

# Fingerprints compared with each other at once; larger groups are split.
COMPARED_TOGETHER = 1024
# Generator polynomial of the (23, 12) Golay code, and where the three segments of a fingerprint begin.
GENERATOR = 0b110001110101
SEGMENTS = ((0, 23), (23, 23), (46, 18))
# Two fingerprints this far apart or less always share a key.
MAX_DISTANCE = 4


def fingerprint(text: bytes, shingle_words: int) -> int:
    """The SimHash of a text, as a signed 64-bit number; 0 for a text without words."""
    ones, count, before = np.zeros(64, np.int64), 0, []
    for words in word_blocks(text.lower()):
        words = before + words
        ends = list(accumulate(len(word) + 1 for word in words))
        line = b" ".join(words)
        if len(words) >= shingle_words:
            starts = [0, *ends[: len(words) - shingle_words]]
            hashes = [
                xxhash.xxh64_intdigest(line[start : end - 1], 42)
                for start, end in zip(starts, ends[shingle_words - 1 :])
            ]
            for i in range(0, len(hashes), 1 << 16):
                part = np.array(hashes[i : i + (1 << 16)], "<u8")
                ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
            count += len(hashes)
        before = words[max(0, len(words) - shingle_words + 1) :]
    if not count and before:
        ones += np.unpackbits(np.array([xxhash.xxh64_intdigest(b" ".join(before), 42)], "<u8").view(np.uint8), bitorder="little")
        count = 1
    return int(np.packbits(2 * ones > count, bitorder="little").view("<i8")[0])


def _remainder(word: int) -> int:
    """The remainder of a 23-bit polynomial divided by the generator."""
    for bit in range(22, 10, -1):
        if word >> bit & 1:
            word ^= GENERATOR << (bit - 11)
    return word


@lru_cache(maxsize=1)
def _code() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Remainders of the upper 12 bits; for each remainder, the errors that explain it, and how many.

    Every remainder has one error of at most 3 bits.  Where it has 3, there are
    5 errors of 4 bits besides, and the codewords behind all 6 count as near.
    """
    upper = np.array([_remainder(word << 11) for word in range(4096)])
    errors: dict[int, list[int]] = {}
    for bits in range(5):
        for places in combinations(range(23), bits):
            error = sum(1 << place for place in places)
            known = errors.setdefault(_remainder(error), [])
            if bits < 4 or known[0].bit_count() == 3:
                known.append(error)
    table = np.zeros((2048, 6), np.int64)
    for remainder, found in errors.items():
        table[remainder, : len(found)] = found
    return upper, table, np.array([len(errors[remainder]) for remainder in range(2048)])


def near_codewords(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indices of the codewords near each 23-bit word (up to 6), and how many there are.

    Words that differ in at most 2 bits have one in common.
    """
    upper, table, counts = _code()
    remainder = upper[words >> 11] ^ (words & 0x7FF)
    return (words[:, None] ^ table[remainder]) >> 11, counts[remainder]


def segment_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of fingerprints: the row of each, and the key.

    Of 4 differing bits, some two of the three segments hold 2 at most.  So a
    key joins near codewords of two segments.
    """
    near = [near_codewords((prints.view(np.uint64) >> np.uint64(at)).astype(np.int64) & (1 << size) - 1) for at, size in SEGMENTS]
    rows, keys = [], []
    for kind, (one, two) in enumerate(combinations(range(3), 2)):
        (left, lefts), (right, rights) = near[one], near[two]
        used = (np.arange(6) < lefts[:, None])[:, :, None] & (np.arange(6) < rights[:, None])[:, None, :]
        rows.append(np.nonzero(used)[0])
        keys.append((kind << 24 | left[:, :, None] << 12 | right[:, None, :])[used])
    return np.concatenate(rows), np.concatenate(keys)


def _links(keys: np.ndarray, prints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links among fingerprints with equal keys, in sorted order of keys: enough to connect what is linked."""
    ones, others = [], []
    step = 1
    at = np.arange(len(keys) - 1)
    while len(at := at[at + step < len(keys)]) and len(at := at[keys[at] == keys[at + step]]):
        near = at[np.bitwise_count((prints[at] ^ prints[at + step]).view(np.uint64)) <= distance]
        ones.append(near)
        others.append(near + step)
        step += 1
        if sum(map(len, ones)) > 2_000_000:
            ones, others = ([x] for x in _forest(prints, np.concatenate(ones), np.concatenate(others)))
    if not ones:
        return prints[:0], prints[:0]
    ones, others = _forest(prints, np.concatenate(ones), np.concatenate(others))
    return prints[ones], prints[others]


def _forest(prints: np.ndarray, ones: np.ndarray, others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the same fingerprints as those given, at most one for each."""
    values, first, node = np.unique(prints[np.concatenate([ones, others])], return_index=True, return_inverse=True)
    places = np.concatenate([ones, others])[first]
    a, b = node[: len(ones)], node[len(ones) :]
    label = np.arange(len(values))
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, label[a], low)
        np.minimum.at(new, label[b], low)
        new = new[new]
        if (new == label).all():
            break
        label = new
    tied = np.flatnonzero(label != np.arange(len(values)))
    return places[tied], places[label[tied]]


def _linked_prints(prints: DataFrame, distance: int) -> DataFrame:
    """Pairs ``a``, ``b`` of fingerprints that connect all within ``distance``."""

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy()
            for i in range(0, len(values), 4096):
                rows, keys = segment_keys(values[i : i + 4096])
                yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(values[i : i + 4096][rows])], ["key", "print"])

    # Each fingerprint gives dozens of keys, so the few bytes of fingerprints are spread over as many tasks as a shuffle has.
    tasks = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = prints.select("print").repartition(tasks, "print").mapInArrow(keyed, "key long, print long")
    crowded = written(
        keys.groupBy("key").count().filter(F.col("count") > COMPARED_TOGETHER)
        .select("key", F.ceil(F.col("count") / COMPARED_TOGETHER).alias("parts")),
        "crowded-keys",
    )
    # A crowded key's fingerprints are dealt to parts, and each two parts meet under a key of their own.
    part = F.pmod(F.xxhash64("print"), F.col("parts"))
    meetings = F.when(
        F.col("parts").isNotNull(),
        F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda i: F.struct(F.least(i, part).alias("i"), F.greatest(i, part).alias("j"))),
    ).otherwise(F.array(F.struct(F.lit(0).cast("long").alias("i"), F.lit(0).cast("long").alias("j"))))
    rows = keys if crowded.isEmpty() else (
        keys.join(crowded, "key", "left").select("print", "key", F.explode(meetings).alias("part"))
        .select(F.xxhash64("key", "part.i", "part.j").alias("key"), "print")
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, values = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            keys = np.concatenate([keys, batch.column(0).to_numpy()])
            values = np.concatenate([values, batch.column(1).to_numpy()])
            if len(keys) < 1 << 19:
                continue
            last = int(np.searchsorted(keys, keys[-1]))  # the last key may go on in the next batch
            yield pa.RecordBatch.from_arrays([*map(pa.array, _links(keys[:last], values[:last], distance))], ["a", "b"])
            keys, values = keys[last:], values[last:]
        yield pa.RecordBatch.from_arrays([*map(pa.array, _links(keys, values, distance))], ["a", "b"])

    return rows.repartition("key").sortWithinPartitions("key").mapInArrow(compare, "a long, b long")


def simhash_groups(
    docs: DataFrame, shingle_words: int = 4, distance: int = MAX_DISTANCE, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Group texts whose fingerprints are linked by at most ``distance`` (0 to 4) differing bits.

    Returns a row per document: doc_id, fingerprint (16 hex digits) and
    component_id, the smallest id reachable over links.  Texts are lower-cased
    (A-Z) and cut into shingles of ``shingle_words`` words; shorter ones are one
    shingle.  NULL, empty and blank texts have fingerprint zero and are linked
    like others.  NULL ids never name a group, unless it has no other.
    Repeated rows give repeated results.  Other columns are left out.
    """
    if not 0 <= distance <= MAX_DISTANCE:
        raise ValueError(f"distance must be from 0 to {MAX_DISTANCE}")

    @F.arrow_udf("long")
    def printed(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(text.as_buffer().to_pybytes(), shingle_words) for text in texts], pa.int64())

    content = text_or_empty(docs, text).cast("binary")
    found = written(docs.select(docs[doc_id].alias("doc_id"), printed(content).alias("print")), "fingerprints")
    prints = found.groupBy("print").agg(F.min("doc_id").alias("first_id"))
    links = connected_components(_linked_prints(prints, distance), "print-links")
    groups = prints.join(links, prints["print"] == links["node"], "left").select(
        "print", "first_id", F.coalesce("component", "print").alias("component")
    )
    groups = written(groups, "print-groups")
    first = written(groups.groupBy("component").agg(F.min("first_id").alias("component_id")), "first-ids")
    named = groups.join(first, "component").select("print", "component_id")
    return found.join(named, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )
