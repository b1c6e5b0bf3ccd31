"""Scoring texts for toxicity by boosted trees over a few dense features."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerforge.llm.tables import text_or_empty, written
from ledgerforge.llm.words import text_blocks

# Labelled documents that the model learns from, and stems in its lexicon.
SAMPLE, LEXICON = 20_000, 300
STEMS = (4, 5)
NEAR = 5
SECOND_PERSON = frozenset(
    "you your yours yourself u tu te toi ton ta tes vous votre vos du dich dir dein deine ihr euch tú ti tus usted ustedes".encode().split()
)
_UPPER = bytes(range(65, 91))
_MARKS = bytes(x for x in range(33, 127) if not chr(x).isalnum())
# Lower-case letters; marks and digits become spaces.
_PLAIN = bytes(x + 32 if 65 <= x <= 90 else 32 if x in _MARKS or 48 <= x <= 57 else x for x in range(256))
# Digits and marks that stand for letters.
_SPELLED = bytes.maketrans(b"013457@$!" + _UPPER, b"oieastasi" + _UPPER.lower())
_HIDDEN = re.compile(rb"[A-Za-z]+[0-9@$!*._-]+[A-Za-z][A-Za-z0-9@$!*]*")


def _stems(word: bytes) -> list[bytes]:
    """The stems of a word, shortest first; a shorter word is its own."""
    return [word[:size] for size in STEMS if len(word) >= size] or [word]


def features(text: bytes, lexicon: dict[bytes, float]) -> list[float]:
    """Lexicon density, hits, different stems and their weight, nearness to a second person, capitals, marks, hidden words and hits among these."""
    heads = {stem[: STEMS[0]] for stem in lexicon}
    words = hits = near = hidden = uncovered = 0
    found: Counter = Counter()
    for block in text_blocks(text):
        plain = block.translate(_PLAIN).split()
        words += len(plain)
        for i in [i for i, word in enumerate(plain) if word[: STEMS[0]] in heads]:
            known = [stem for stem in _stems(plain[i]) if stem in lexicon]
            if known:
                found[known[-1]] += 1
                hits += 1
                near += not SECOND_PERSON.isdisjoint(plain[max(0, i - NEAR) : i + NEAR + 1])
        for match in _HIDDEN.findall(block):
            hidden += 1
            word = match.translate(_SPELLED, b"*._-")
            uncovered += any(stem in lexicon for stem in _stems(word))
    size, count = max(1, len(text)), max(1, words)
    return [
        hits / count, float(hits), float(len(found)), sum(lexicon[stem] for stem in found), near / count,
        (len(text) - len(text.translate(None, _UPPER))) / size, (len(text) - len(text.translate(None, _MARKS))) / size,
        hidden / count, float(uncovered),
    ]


def _lexicon(labelled: DataFrame) -> dict[bytes, float]:
    """Stems that mark toxic texts, and their log odds."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: tuple[Counter, Counter] = (Counter(), Counter())
            for text, label in zip(batch.column("text"), batch.column("label").to_pylist()):
                words = set(text.as_buffer().to_pybytes().translate(_PLAIN).split())
                counts[int(label)].update({stem for word in words for stem in _stems(word)})
            stems = list(counts[0] | counts[1])
            yield pa.RecordBatch.from_arrays(
                [pa.array(stems, pa.binary()), *(pa.array([each[stem] for stem in stems], pa.int64()) for each in counts)],
                ["stem", "clean", "toxic"],
            )

    totals = dict(labelled.groupBy("label").count().collect())
    counts = labelled.select("text", "label").mapInArrow(counted, "stem binary, clean long, toxic long")
    odds = F.log((F.col("toxic") + 0.5) / (totals.get(1.0, 0) + 1) / ((F.col("clean") + 0.5) / (totals.get(0.0, 0) + 1)))
    best = counts.groupBy("stem").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).filter("toxic > 2")
    best = best.select("stem", odds.alias("odds")).filter("odds > 2").orderBy(F.desc("odds"), "stem").limit(LEXICON)
    return {bytes(row["stem"]): row["odds"] for row in best.collect()}


def _measured(docs: DataFrame, content: str, lexicon: dict[bytes, float]) -> DataFrame:
    """Add the features of column ``content`` as the vector ``__features``."""

    @F.arrow_udf("array<double>")
    def measure(texts: pa.Array) -> pa.Array:
        found = [features(text.as_buffer().to_pybytes(), lexicon) for text in texts]
        return pa.array(found, pa.list_(pa.float64()))

    return docs.withColumn("__features", array_to_vector(measure(content)))


def toxicity_scores(
    docs: DataFrame, labels: DataFrame, learns: Column, sample: int = SAMPLE, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Add ``toxicity`` (0 to 1) to ``docs``, learned from ``labels`` (doc_id, toxic).

    ``learns``, over the column ``doc_id`` of ``labels``, tells which rows may be
    learned from; at most ``sample`` of them are, spread evenly by a hash.  Half
    of them give the lexicon of telling word stems, most others the trees, and
    the rest the isotonic calibration.  NULL labels and ids don't count; of
    several labels for a document the highest does.  NULL text is empty.  With
    labels of one kind only, all texts get that label's score, without labels 0.
    A column already named ``toxicity`` is replaced; other columns stay.
    """
    picked = labels.filter(learns).select(labels["doc_id"].alias("__id"), labels["toxic"].cast("double").alias("label"))
    picked = picked.dropna().groupBy("__id").agg(F.max("label").alias("label"))
    picked = picked.orderBy(F.xxhash64("__id"), "__id").limit(sample)
    content = text_or_empty(docs, text).cast("binary").alias("text")
    # At most ``sample`` ids are broadcast.
    labelled = docs.select(docs[doc_id].alias("__id"), content).join(F.broadcast(picked), "__id").withColumn(
        "part", F.pmod(F.xxhash64(F.lit("part"), "__id"), F.lit(8))
    )
    labelled = written(labelled, "labelled-texts")
    kinds = [row["label"] for row in labelled.select("label").distinct().collect()]
    if len(kinds) < 2:
        return docs.withColumn("toxicity", F.lit(float(kinds[0]) if kinds else 0.0))
    lexicon = _lexicon(labelled.filter("part < 4"))
    measured = written(_measured(labelled, "text", lexicon).select("part", "label", "__features"), "toxicity-features")
    to_fit = measured.filter("part BETWEEN 4 AND 6")
    if to_fit.select("label").distinct().count() < 2:
        to_fit = measured
    trees = GBTClassifier(
        featuresCol="__features", labelCol="label", maxIter=20, maxDepth=3, stepSize=0.2, seed=1, predictionCol="__class",
    ).setProbabilityCol("__odds").setRawPredictionCol("__raw").fit(to_fit)

    def guessed(rows: DataFrame) -> DataFrame:
        return trees.transform(rows).withColumn("__guess", vector_to_array("__odds")[1])

    to_calibrate = measured.filter("part = 7")
    if to_calibrate.select("label").distinct().count() < 2:
        to_calibrate = measured
    steps = IsotonicRegression(featuresCol="__guess", labelCol="label", predictionCol="__score").fit(guessed(to_calibrate))
    rows = docs.drop("toxicity").withColumn("__text", text_or_empty(docs, text).cast("binary"))

    scored = steps.transform(guessed(_measured(rows, "__text", lexicon)))
    # Within a step of the calibration the trees' own order is kept.
    return scored.withColumn("toxicity", 0.98 * F.col("__score") + 0.02 * F.col("__guess")).select(
        *rows.columns, "toxicity"
    ).drop("__text")
