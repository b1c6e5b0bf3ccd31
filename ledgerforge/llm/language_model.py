"""A log-bilinear language model that scores whole texts."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerforge.llm.tables import text_or_empty, written
from ledgerforge.llm.words import named_texts

# Words at least this frequent have vectors of their own; rarer ones share those of their group.
LEAST_COUNT, GROUPS = 10, 128
SIZE, FAR, BATCH, RATE = 16, 16, 4096, 0.1
# Noise drawn for each step over classes, and for each word within its class.
CLASS_NOISE, WORD_NOISE = 64, 2
# Places scored at once: few enough for their scores to stay in a processor's cache.
SCORED_TOGETHER = 128
# Tokens that one copy of the model learns from, at least: enough for its vectors to settle before copies are averaged.
TOKENS_OF_COPY = 10_000_000
END = np.int64(0)


def _group(heads: np.ndarray) -> np.ndarray:
    """The group of a word, by its first two bytes: they tell languages apart."""
    return (heads * 0x9E3779B1 >> 12) % GROUPS


@dataclass
class Vocabulary:
    """The held words, by hash, with their counts and symbols; the symbols' classes and shares; totals over all words.

    Symbols are the held words and the groups of the others.  They are numbered
    by class, and there are about as many classes as symbols in one.
    """

    names: np.ndarray
    counts: np.ndarray
    symbols: np.ndarray
    group_symbols: np.ndarray
    group_weights: np.ndarray
    class_starts: np.ndarray
    classes: np.ndarray
    shares: np.ndarray
    tokens: int
    distinct: int

    def look_up(self, names: np.ndarray, heads: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Symbol and count of each word; the count is -1 where it isn't held."""
        at = np.minimum(np.searchsorted(self.names, names), len(self.names) - 1)
        held = self.names[at] == names
        return np.where(held, self.symbols[at], self.group_symbols[_group(heads)]), np.where(held, self.counts[at], -1)


class Weights:
    """The model's numbers, as rows of one matrix.

    Vectors of the symbols as context, their output vectors, output vectors of
    the classes, and weights of the places before a word.  The last column of
    output vectors is the bias.
    """

    def __init__(self, known: Vocabulary):
        """Small context vectors, and biases that give each class and symbol its share."""
        self.known, count, classes = known, len(known.shares), len(known.class_starts) - 1
        self.rows = np.zeros((2 * count + classes + 3, SIZE + 1), np.float32)
        self.words, self.outputs, self.classes, self.places = np.split(self.rows, np.cumsum([count, count, classes]))
        self.words[:, :SIZE] = np.random.default_rng(1).normal(0, 0.1, (count, SIZE))
        self.places[:, :SIZE] = 1
        self.class_shares = np.add.reduceat(known.shares, known.class_starts[:-1])
        self.inner_shares = known.shares / self.class_shares[known.classes]
        self.classes[:, SIZE], self.outputs[:, SIZE] = np.log(self.class_shares), np.log(self.inner_shares)

    def near(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Vectors of the last word, the one before, and the mean of the last ``FAR``; from place ``FAR`` on."""
        vectors = self.words.take(symbols, axis=0)
        return vectors[FAR - 1 : -1], vectors[FAR - 2 : -2], _window_sums(vectors)[:-1] / np.float32(FAR)

    def context(self, near: tuple[np.ndarray, np.ndarray, np.ndarray]) -> np.ndarray:
        """What output vectors are multiplied by: the places before a word taken together, and 1 for the bias."""
        found = sum(each * place for each, place in zip(near, self.places))
        found[:, SIZE] = 1
        return found

    def log_shares(self, symbols: np.ndarray) -> np.ndarray:
        """log10 of the probability of each symbol from place ``FAR`` on: that of its class, times its own within the class."""
        if len(symbols) <= FAR:
            return np.zeros(0)
        context, real = self.context(self.near(symbols)), symbols[FAR:]
        # No score is larger than the product of the longest rows.
        large = _longest(context) * self.longest_output > 60**2
        classes = self.known.classes[real]
        order = np.argsort(classes, kind="stable")
        context, real, classes = context.take(order, axis=0), real[order], classes[order]
        sums = _log_picked(context, self.classes, classes, large)
        first = np.flatnonzero(np.diff(classes, prepend=-1))
        for low, high in zip(first.tolist(), [*first[1:].tolist(), len(classes)]):
            start, stop = self.known.class_starts[classes[low] : classes[low] + 2].tolist()
            if stop - start > 1:
                sums[low:high] += _log_picked(context[low:high], self.outputs[start:stop], real[low:high] - start, large)
        found = np.empty(len(sums))
        found[order] = sums
        return found / np.log(10)

    @cached_property
    def longest_output(self) -> float:
        """Of the output vectors, once learning is over."""
        return max(_longest(self.outputs), _longest(self.classes))


def _longest(rows: np.ndarray) -> float:
    """The squared length of the longest row."""
    return float(np.einsum("nd,nd->n", rows, rows).max())


def _window_sums(rows: np.ndarray) -> np.ndarray:
    """The sum of each ``FAR`` rows that follow each other, by doubling: ``FAR`` is a power of 2."""
    size = 1
    while size < FAR:
        rows = rows[:-size] + rows[size:]
        size *= 2
    return rows


def _log_picked(context: np.ndarray, outputs: np.ndarray, picked: np.ndarray, large: bool) -> np.ndarray:
    """Logarithm of the probability of one of the ``outputs`` for each row of ``context``; scores may be ``large``."""
    found, ones = np.empty(len(context)), np.ones(len(outputs), np.float32)
    room, places = np.empty((min(len(context), SCORED_TOGETHER), len(outputs)), np.float32), np.arange(SCORED_TOGETHER)
    for start in range(0, len(context), SCORED_TOGETHER):
        part = slice(start, start + SCORED_TOGETHER)
        scores = np.matmul(context[part], outputs.T, out=room[: len(context) - start])
        if large:
            scores -= scores.max(axis=1, keepdims=True)
        own = scores[places[: len(scores)], picked[part]]
        found[part] = own - np.log(np.exp(scores, out=scores) @ ones)
    return found


class Trainer:
    """Noise-contrastive estimation: real classes and words are told from drawn ones, without a sum over all of them."""

    def __init__(self, weights: Weights):
        self.weights, self.draw = weights, np.random.default_rng(2)
        self.spent = np.ones_like(weights.rows)
        self.hits = np.zeros(len(weights.rows), np.int64)
        self.reached = np.append(0.0, np.cumsum(weights.known.shares))
        self.class_offset = np.log(CLASS_NOISE * weights.class_shares).astype(np.float32)
        self.word_offset = np.log(WORD_NOISE * weights.inner_shares).astype(np.float32)

    def _change(self, first: int, rows: np.ndarray, slopes: np.ndarray) -> None:
        """Add up the slopes of each row, counted from row ``first``, and take a step."""
        order = np.argsort(rows)
        rows = rows[order]
        starts = np.flatnonzero(np.append(True, rows[1:] != rows[:-1]))
        hits, rows = np.diff(starts, append=len(order)), rows[starts] + first
        slopes = np.add.reduceat(slopes.take(order, axis=0), starts, axis=0)
        spent = self.spent.take(rows, axis=0) + slopes**2
        self.spent[rows] = spent
        self.weights.rows[rows] = self.weights.rows.take(rows, axis=0) + RATE * slopes / np.sqrt(spent)
        self.hits[rows] += hits

    def learn(self, symbols: np.ndarray, counted: np.ndarray) -> None:
        """One step on the ``counted`` places of ``symbols``, from place ``FAR`` on."""
        at = np.flatnonzero(counted[FAR:])
        if not len(at):
            return
        w, known, real = self.weights, self.weights.known, symbols[FAR:][at]
        near = w.near(symbols)
        context = w.context(near).take(at, axis=0)
        classes, count = known.classes[real], len(known.shares)

        noise = self.draw.choice(len(w.class_shares), CLASS_NOISE, p=w.class_shares)
        outputs = w.classes.take(classes, axis=0)
        pull = _sigmoid(self.class_offset[classes] - np.einsum("nd,nd->n", context, outputs))
        push = -_sigmoid(context @ w.classes[noise].T - self.class_offset[noise])
        to_context = pull[:, None] * outputs + push @ w.classes[noise]
        class_slopes = np.vstack([pull[:, None] * context, push.T @ context])

        inner = np.flatnonzero(np.diff(known.class_starts)[classes] > 1)
        start, stop = known.class_starts[classes[inner]], known.class_starts[classes[inner] + 1]
        low, high = self.reached[start], self.reached[stop]
        drawn = np.searchsorted(self.reached, low + (high - low) * self.draw.random((WORD_NOISE, len(inner))), "right") - 1
        words = np.vstack([real[inner], np.clip(drawn, start, stop - 1)])
        outputs, own = w.outputs.take(words, axis=0), context.take(inner, axis=0)
        errors = -_sigmoid(np.einsum("knd,nd->kn", outputs, own) - self.word_offset[words])
        errors[0] += 1
        to_context[inner] += np.einsum("kn,knd->nd", errors, outputs)
        to_context[:, SIZE] = 0

        slopes = np.zeros((len(symbols) - FAR, SIZE + 1), np.float32)
        slopes[at] = to_context
        last, before, far = (slopes * place for place in w.places)
        inputs = np.zeros((len(symbols), SIZE + 1), np.float32)
        inputs[FAR - 1 : -1] += last
        inputs[FAR - 2 : -2] += before
        # A word learns from the ``FAR`` places after it and the next one.
        around = np.zeros((len(far) + 2 * FAR - 1, SIZE + 1), np.float32)
        around[FAR : 1 - FAR] = far
        inputs[:-1] += (_window_sums(around)[1:] + around[: len(inputs) - 1]) / np.float32(FAR)
        places = np.array([(each * slopes).sum(0) for each in near])
        if len(inner):
            self._change(count, words.ravel(), (errors[:, :, None] * own).reshape(-1, SIZE + 1))
        self._change(2 * count, np.append(classes, noise), class_slopes)
        self._change(0, symbols, inputs)
        self._change(len(w.rows) - 3, np.arange(3), places)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class Tokens:
    """The words and ends of some texts in a row: hashes, first bytes, and how many there are of each text."""

    names: np.ndarray
    heads: np.ndarray
    sizes: np.ndarray

    def stream(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The symbols with ``FAR`` ends before each text, and where they stand."""
        at = np.arange(len(symbols)) + FAR * np.repeat(np.arange(1, len(self.sizes) + 1), self.sizes)
        row = np.zeros(len(symbols) + FAR * len(self.sizes), np.int64)
        row[at] = symbols
        return row, at


def _tokens(batch: pa.RecordBatch) -> Iterator[Tokens]:
    """All texts of a batch, lower-cased, in groups."""
    for names, heads, sizes in named_texts(text.as_buffer().to_pybytes().lower() for text in batch.column("text")):
        ends = np.cumsum(sizes)
        yield Tokens(np.insert(names.view(np.int64), ends, END), np.insert(heads, ends, 0), sizes + 1)


def count_words(texts: DataFrame) -> DataFrame:
    """How often each word (by hash ``name``) and text end occurs in column ``text``: name, word_group, count."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [(part.names, part.heads) for part in _tokens(batch)]
            if parts:
                names, heads = (np.concatenate(part) for part in zip(*parts))
                names, first, count = np.unique(names, return_index=True, return_counts=True)
                arrays = [pa.array(names), pa.array(_group(heads[first]).astype(np.int32)), pa.array(count)]
                yield pa.RecordBatch.from_arrays(arrays, ["name", "word_group", "count"])

    rows = texts.select(text_or_empty(texts).cast("binary").alias("text")).mapInArrow(counted, "name long, word_group int, count long")
    return rows.groupBy("name").agg(F.min("word_group").alias("word_group"), F.sum("count").alias("count"))


def vocabulary(counts: DataFrame) -> Vocabulary:
    """The words of ``counts`` that occur ``LEAST_COUNT`` times or more, and totals of the others by group."""
    is_held = (F.col("count") >= LEAST_COUNT) | (F.col("name") == int(END))
    held = counts.filter(is_held).select("name", "word_group", "count").toArrow()
    names, groups, count = (held.column(i).to_numpy().astype(np.int64) for i in range(3))
    if END not in names:
        names, groups, count = np.append(names, END), np.append(groups, 0), np.append(count, 0)
    sums, words = np.zeros(GROUPS), np.zeros(GROUPS)
    for row in counts.filter(~is_held).groupBy("word_group").agg(F.sum("count").alias("sum"), F.count("*").alias("words")).collect():
        sums[row["word_group"]], words[row["word_group"]] = row["sum"], row["words"]

    # Symbols that begin alike stand together, and classes have equal sums of the roots of their counts.
    weights = np.append(count, sums) + 0.5
    order = np.lexsort((np.append(names, np.arange(GROUPS)), -weights, np.append(groups, np.arange(GROUPS))))
    symbols = np.empty(len(order), np.int64)
    symbols[order] = np.arange(len(order))
    shares, roots = weights[order] / weights.sum(), np.sqrt(weights[order])
    classes = ((np.cumsum(roots) - roots / 2) / roots.sum() * int(len(order) ** 0.5)).astype(np.int64)
    _, starts, classes = np.unique(classes, return_index=True, return_inverse=True)
    by_name = np.argsort(names)
    return Vocabulary(
        names[by_name], count[by_name], symbols[: len(names)][by_name], symbols[len(names) :], sums + 0.5 * (words + 1),
        np.append(starts, len(order)), classes, shares, int(count.sum() + sums.sum()), int(np.count_nonzero(count) + words.sum()),
    )


def train(texts: DataFrame, known: Vocabulary) -> Weights:
    """Fit the model to all of column ``text``.

    Copies of the model learn side by side, and each row of weights is averaged
    over the copies that changed it.  Their number follows from the tokens, not
    from how the texts are split, so scores don't get worse on more machines
    and what the copies write stays in proportion to the texts.
    """
    columns = [f"w{i}" for i in range(SIZE + 1)]

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trainer = Trainer(Weights(known))
        for batch in batches:
            for part in _tokens(batch):
                symbols, at = part.stream(known.look_up(part.names, part.heads)[0])
                counted = np.zeros(len(symbols), bool)
                counted[at] = True
                for i in range(0, len(symbols) - FAR, BATCH):
                    trainer.learn(symbols[i : i + BATCH + FAR], counted[i : i + BATCH + FAR])
        changed = np.flatnonzero(trainer.hits)
        for i in range(0, len(changed), 1 << 16):
            rows = changed[i : i + (1 << 16)]
            parts = [pa.array(column) for column in trainer.weights.rows[rows].T]
            yield pa.RecordBatch.from_arrays([pa.array(rows), pa.array(trainer.hits[rows]), *parts], ["row", "hits", *columns])

    copies = known.tokens // TOKENS_OF_COPY + 1
    rows = texts.select(text_or_empty(texts).cast("binary").alias("text")).coalesce(copies).mapInArrow(
        learn, "row long, hits long" + "".join(f", {column} float" for column in columns)
    )
    mean = rows.groupBy("row").agg(
        *((F.sum(F.col(column) * F.col("hits")) / F.sum("hits")).cast("float").alias(column) for column in columns)
    ).toArrow()
    weights = Weights(known)
    at = mean.column("row").to_numpy()
    for i, column in enumerate(columns):
        weights.rows[at, i] = mean.column(column).to_numpy()
    return weights


def score_texts(docs: DataFrame, learns: Column, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Score every text by a model of the rows where ``learns`` is true.

    Tokens are the words, A-Z lower-cased, and the end of the text.  A token's
    probability is that of its class after the words before it, times its own
    within the class.  Words seen fewer than ``LEAST_COUNT`` times are taken in
    groups, times their share of the group; all tokens, with one for unseen
    words in each group, sum to 1.  Tasks hold the vectors of all other words.

    Returns a row per document: doc_id, learned (whether the model learned from
    it), n_tokens, n_known (tokens seen in learning), train_tokens, base_score
    (log10 by counts alone) and score (log10 by the model).  NULL text is empty;
    a NULL in ``learns`` is false; with nothing to learn from, all tokens are
    unseen.  Repeated rows count each time.  Other columns are left out.
    """
    rows = docs.select(
        docs[doc_id].alias("doc_id"), F.coalesce(learns, F.lit(False)).alias("learned"),
        text_or_empty(docs, text).cast("binary").alias("text"),
    )
    counts = written(count_words(rows.filter("learned")), "word-counts")
    known = vocabulary(counts)
    weights = train(rows.filter("learned"), known)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row for each text, without the words whose counts aren't held; and one for each such word."""
        for batch in batches:
            sums, rare_rows, rare_names, first = [], [], [], 0
            rows = batch.column("row").to_numpy()
            for part in _tokens(batch):
                symbols, count = known.look_up(part.names, part.heads)
                held = count >= 0
                by_count = np.log10(count + 0.5, where=held, out=np.zeros(len(count)))
                stream, at = part.stream(symbols)
                score = weights.log_shares(stream)[at - FAR]
                score[~held] -= np.log10(known.group_weights[_group(part.heads[~held])])
                starts = np.cumsum(part.sizes) - part.sizes
                sums.append([part.sizes, *(np.add.reduceat(each, starts) for each in ((count > 0).astype(np.int64), by_count, score))])
                rare_names.append(part.names[~held])
                rare_rows.append(np.repeat(rows[first : first + len(starts)], part.sizes)[~held])
                first += len(starts)
            if not sums:
                continue
            tokens, seen, base, score = (np.concatenate(each) for each in zip(*sums))
            names, owners = np.concatenate(rare_names), np.concatenate(rare_rows)
            fill = pa.nulls(len(names), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [
                    pa.concat_arrays([batch.column("row"), pa.array(owners, pa.int64())]),
                    pa.concat_arrays([batch.column("row"), pa.array(names, pa.int64())]),
                    pa.concat_arrays([batch.column("doc_id"), pa.nulls(len(names), batch.column("doc_id").type)]),
                    pa.concat_arrays([batch.column("learned"), pa.nulls(len(names), pa.bool_())]),
                    pa.concat_arrays([pa.array(tokens, pa.int64()), fill]),
                    pa.concat_arrays([pa.array(seen, pa.int64()), fill]),
                    pa.concat_arrays([pa.array(base, pa.float64()), fill.cast(pa.float64())]),
                    pa.concat_arrays([pa.array(score, pa.float64()), fill.cast(pa.float64())]),
                ],
                ["row", "name", "doc_id", "learned", "n_tokens", "n_known", "base", "score"],
            )

    kind = docs.schema[doc_id].dataType.simpleString()
    schema = f"row long, name long, doc_id {kind}, learned boolean, n_tokens long, n_known long, base double, score double"
    parts = rows.withColumn("row", F.monotonically_increasing_id()).mapInArrow(scored, schema)
    rare = F.col("n_tokens").isNull()
    share = F.when(rare, F.log10(F.coalesce("count", F.lit(0)) + 0.5)).otherwise(0.0)
    total = parts.join(counts.select("name", "count"), "name", "left").groupBy("row").agg(
        F.max("doc_id").alias("doc_id"), F.max("learned").alias("learned"), F.sum("n_tokens").alias("n_tokens"),
        (F.sum("n_known") + F.count(F.when(rare, F.col("count")))).alias("n_known"),
        F.sum(F.coalesce("base", share)).alias("base"), F.sum(F.coalesce("score", share)).alias("score"),
    )
    whole = float(np.log10(known.tokens + 0.5 * (known.distinct + 1)))
    return total.select(
        "doc_id", "learned", "n_tokens", "n_known", F.lit(known.tokens).cast("long").alias("train_tokens"),
        (F.col("base") - F.col("n_tokens") * whole).alias("base_score"), "score",
    )
