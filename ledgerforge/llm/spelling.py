"""Spelling variants: words one edit apart, found through k-d trees over letter counts."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerforge.llm.tables import text_or_empty, written
from ledgerforge.llm.words import text_blocks

# Letters are counted in this many groups, by code point.
DIMENSIONS = 32
# Words that the shared upper tree is fitted to; distinct words counted before a task passes them on.
SAMPLE, HELD = 100_000, 200_000
# Code points of the words that meet in one task; words of a leaf there; pairs compared at once.
SHARE, LEAF, PAIRS = 1 << 19, 24, 1 << 18


def count_words(docs: DataFrame, least_length: int = 6, least_count: int = 5) -> DataFrame:
    """Words of Latin letters in all texts, A-Z in lower case, and how often they occur: ``word``, ``n``.

    Accented letters are kept as they are.  NULL texts have no words; columns
    other than ``text`` don't matter, and repeated rows count each time.
    """
    run = re.compile("[a-zÀ-ÿ]{%d,}" % least_length)

    def counted(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Counter()

        def table() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], ["word", "n"])

        for part in parts:
            for text in part.column(0):
                for block in text_blocks(text.as_py()):
                    found.update(run.findall(block.lower().decode()))
                if len(found) > HELD:
                    yield table()
                    found.clear()
        yield table()

    counts = docs.select(text_or_empty(docs).cast("binary")).mapInArrow(counted, "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= least_count)


def _codes(words: list[str], length: int) -> np.ndarray:
    """The code points of words of one length, a row each."""
    return np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(-1, length)


def letter_counts(words: list[str]) -> np.ndarray:
    """How many letters of each group every word has."""
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32) % DIMENSIONS
    places = np.repeat(np.arange(len(words)), sizes) * DIMENSIONS + letters
    return np.bincount(places, minlength=len(words) * DIMENSIONS).reshape(-1, DIMENSIONS).astype(np.int32)


@dataclass
class Node:
    """A box of letter counts: either halved along one dimension, or a leaf with a number and its points."""

    low: np.ndarray
    high: np.ndarray
    dimension: int = 0
    least: int = 0
    halves: tuple[Node, Node] | None = None
    number: int = 0
    rows: np.ndarray | None = None


def grow(points: np.ndarray, limit: float, tight: bool) -> tuple[Node, list[Node]]:
    """A k-d tree over ``points`` and its leaves, which hold at most ``limit`` points unless those are all equal.

    Boxes are ``tight`` around their points, or together cover all space, for points that come later.
    """
    leaves: list[Node] = []
    whole = np.iinfo(np.int32)

    def branch(rows: np.ndarray, low: np.ndarray, high: np.ndarray) -> Node:
        held = points[rows]
        least, most = held.min(0), held.max(0)
        node = Node(least, most) if tight else Node(low, high)
        if len(rows) <= limit or (least == most).all():
            node.number, node.rows = len(leaves), rows
            leaves.append(node)
            return node
        node.dimension = int(held.var(0).argmax())
        along = held[:, node.dimension]
        node.least = max(int(np.median(along)), int(along.min()) + 1)
        below, above = high.copy(), low.copy()
        below[node.dimension], above[node.dimension] = node.least - 1, node.least
        upper = along >= node.least
        node.halves = branch(rows[~upper], low, below), branch(rows[upper], above, high)
        return node

    everywhere = np.full(points.shape[1], whole.min), np.full(points.shape[1], whole.max)
    return branch(np.arange(len(points)), *everywhere), leaves


def near_leaves(node: Node, points: np.ndarray, reach: int, rows: np.ndarray | None = None) -> Iterator[tuple[Node, np.ndarray]]:
    """Leaves with the rows of ``points`` whose counts differ from the leaf's box by at most ``reach`` in sum."""
    rows = np.arange(len(points)) if rows is None else rows
    held = points[rows]
    rows = rows[np.abs(held - held.clip(node.low, node.high)).sum(1) <= reach]
    if len(rows) and node.halves:
        for half in node.halves:
            yield from near_leaves(half, points, reach, rows)
    elif len(rows):
        yield node, rows


def one_edit(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Which rows of code points differ by exactly one letter replaced, or one more in the longer side."""
    if left.shape[1] == right.shape[1]:
        return (left != right).sum(1) == 1
    short, long = (left, right) if left.shape[1] < right.shape[1] else (right, left)
    size = short.shape[1]
    early, late = short != long[:, :size], short != long[:, 1:]
    first = np.where(early.any(1), early.argmax(1), size)
    last = np.where(late.any(1), size - 1 - late[:, ::-1].argmax(1), -1)
    return last < first


def near_words(asked: list[str], words: list[str], counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each asked word that has any, its row, the number of words one edit away, and the most frequent of them.

    All ``words`` have one length and stand in code-point order; ties go to the first.
    """
    length = len(words[0])
    codes, points = _codes(words, length), letter_counts(words)
    tree, _ = grow(points, LEAF, tight=True)
    order = np.lexsort((np.arange(len(words)), -counts))
    place = np.argsort(order)  # 0 for the most frequent word
    near, best = np.zeros(len(asked), np.int64), np.full(len(asked), len(words))
    sizes = np.fromiter(map(len, asked), np.int64, len(asked))
    for size in (length - 1, length, length + 1):
        these = np.flatnonzero(sizes == size)
        if not len(these) or not size:
            continue
        some = [asked[i] for i in these]
        ask_codes, ask_points = _codes(some, size), letter_counts(some)
        reach = 2 if size == length else 1
        for leaf, rows in near_leaves(tree, ask_points, reach):
            step = max(1, PAIRS // len(leaf.rows))
            for start in range(0, len(rows), step):
                part = rows[start : start + step]
                apart = np.abs(ask_points[part][:, None] - points[leaf.rows][None]).sum(2)
                row, at = np.nonzero(apart <= reach)
                row, at = part[row], leaf.rows[at]
                good = one_edit(ask_codes[row], codes[at])
                np.add.at(near, these[row[good]], 1)
                np.minimum.at(best, these[row[good]], place[at[good]])
    found = np.flatnonzero(near)
    return found, near[found], order[best[found]]


def _upper_trees(words: DataFrame) -> dict[int, tuple[Node, list[int]]]:
    """For each word length a tree whose leaves are shares for one task, and in how many parts each leaf is dealt.

    Fitted to a sample of at most about ``SAMPLE`` words, from which the sizes of shares are estimated.
    """
    total = words.count()
    every = max(1, -(-total // SAMPLE))
    sample = words.filter(F.pmod(F.xxhash64("word"), F.lit(every)) == 0)

    def points(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            held = part.column("word").to_pylist()
            yield pa.RecordBatch.from_arrays([pa.array(map(len, held), pa.int32()), pa.array(letter_counts(held).tolist(), pa.list_(pa.int32()))], ["length", "counts"])

    found = sample.select("word").mapInArrow(points, "length int, counts array<int>").toArrow()
    lengths, trees = found.column("length").to_numpy(), {}
    counts = np.array(found.column("counts").combine_chunks().flatten()).reshape(-1, DIMENSIONS)
    for length in np.unique(lengths).tolist():
        limit = SHARE / length / every
        tree, leaves = grow(counts[lengths == length], max(limit, 1), tight=False)
        trees[length] = tree, [int(-(-len(leaf.rows) // max(limit, 1))) for leaf in leaves]
        for leaf in leaves:
            leaf.rows = None
    return trees


def _dealt(words: DataFrame) -> DataFrame:
    """Every word once in its own share, with its count, and once in each share that may hold words near it."""
    trees = _upper_trees(words)
    everywhere = grow(np.zeros((1, DIMENSIONS), np.int32), 1, tight=False)[0], [1]

    def deal(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            held, counts = np.array(part.column("word").to_pylist(), object), part.column("n").to_numpy()
            sizes = np.fromiter(map(len, held), np.int64, len(held))
            for size in np.unique(sizes).tolist():
                rows = np.flatnonzero(sizes == size)
                points = letter_counts(held[rows].tolist())
                for length, reach in ((size, 0), (size - 1, 1), (size, 2), (size + 1, 1)):
                    tree, dealt = trees.get(length, everywhere)
                    for leaf, some in near_leaves(tree, points, reach) if length else ():
                        groups, some = dealt[leaf.number], rows[some]
                        if reach:  # asks in every part of the share
                            which, some = np.tile(np.arange(groups), len(some)), np.repeat(some, groups)
                        else:
                            which = some % groups
                        yield pa.RecordBatch.from_arrays(
                            [
                                pa.array(np.full(len(some), length, np.int32)), pa.array(np.full(len(some), leaf.number, np.int32)),
                                pa.array(which.astype(np.int32)), pa.array(held[some], pa.string()),
                                pa.array(counts[some], mask=np.full(len(some), reach > 0)),
                            ],
                            ["length", "share", "part", "word", "n"],
                        )

    return words.mapInArrow(deal, "length int, share int, part int, word string, n long")


def _meet(table: pa.Table) -> pa.Table:
    held = table.filter(table.column("n").is_valid()).sort_by("word")
    asked = table.filter(table.column("n").is_null()).column("word")
    words, counts = held.column("word").to_pylist(), held.column("n").to_numpy()
    rows, near, best = near_words(asked.to_pylist(), words, counts) if words else (np.zeros(0, np.int64),) * 3
    form = pa.array([words[i] for i in best], pa.string())
    return pa.table({"word": asked.take(pa.array(rows)), "near": near, "form": form, "form_n": counts[best]})


def _roots(forms: DataFrame) -> DataFrame:
    """Where each word's chain of forms ends; every round doubles the steps taken."""
    roots = written(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if roots.join(ahead, "root", "left_semi").isEmpty():
            return roots
        roots = written(roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")


def spelling_variants(words: DataFrame, times: int = 5) -> DataFrame:
    """Words one inserted, deleted or replaced letter apart, and the more frequent spelling each belongs to.

    ``words`` has ``word`` and its count ``n``; counts of repeated words are
    added up, words that are NULL or empty or have no count are left out, as are
    other columns.  Words meet in shares of nearby letter counts, since one edit changes
    these by two at most; each share is searched with a tree of its own.

    Returns word, form (of the near words the most frequent, ties to the first
    in code-point order, if it occurs at least ``times`` as often; else NULL),
    root (the end of the chain of forms, or the word itself), n, n_near (how
    many near words there are), form_n (the form's count).
    """
    words = words.filter("word != ''").groupBy("word").agg(F.sum("n").cast("long").alias("n")).dropna()
    words = written(words, "words")
    near = _dealt(words).groupBy("length", "share", "part").applyInArrow(_meet, "word string, near long, form string, form_n long")
    best = F.min(F.struct((-F.col("form_n")).alias("less"), "form"))
    near = near.groupBy("word").agg(F.sum("near").alias("n_near"), best.alias("best"))
    good = F.expr(f"-best.less >= {int(times)} * n")
    found = words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(good, F.col("best.form")).alias("form"), F.when(good, -F.col("best.less")).alias("form_n"),
    )
    found = written(found, "spelling")
    return found.join(_roots(found.filter("form IS NOT NULL")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
