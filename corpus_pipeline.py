"""From raw documents to packed training sequences, stage by stage.

Each stage works on all that the one before it kept.  Stages return tables
with the columns of ``documents``; the last returns the training sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerforge.llm.lines import drop_repeated_lines
from ledgerforge.llm.packing import token_pieces, token_sequences
from ledgerforge.llm.simhash import simhash_groups
from ledgerforge.llm.substrings import repeated_words
from ledgerforge.llm.tables import written
from ledgerforge.llm.toxicity import toxicity_scores
from ledgerforge.sources.tables import read_table


def _apart(docs: DataFrame) -> DataFrame:
    """Ids and texts, with the other columns in one, so that their names don't meet those that operators add."""
    return docs.select("doc_id", "text", F.struct(*[name for name in docs.columns if name != "text"]).alias("others"))


def _together(found: DataFrame, docs: DataFrame, text: Column | None = None) -> DataFrame:
    """The columns of ``docs`` again; with ``text`` as the text, if given, and its length."""
    columns = {name: F.col("others")[name] for name in docs.columns if name != "text"}
    if text is not None and "n_chars" in columns:
        columns["n_chars"] = F.length(text).cast(docs.schema["n_chars"].dataType)
    columns["text"] = F.col("text") if text is None else text
    return found.select(*[columns[name].alias(name) for name in docs.columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that are more likely toxic than not."""
    scored = toxicity_scores(_apart(docs), read_table(spark, sf_dir, "labels"), F.lit(True))
    return _together(scored.filter("toxicity < 0.5"), docs)


def drop_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave each shared line only in the first document that holds it; NULL texts become empty."""
    return _together(drop_repeated_lines(_apart(docs)), docs, F.col("text"))


def drop_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near duplicates keep the document with the smallest id."""
    groups = simhash_groups(docs, shingle_words=4, distance=4)
    kept = groups.filter("doc_id <=> component_id").select(F.col("doc_id").alias("kept_id")).distinct()
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["kept_id"]), "left_semi")


def drop_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut out passages that occur elsewhere too; texts without any stay as they are."""
    found = repeated_words(_apart(docs))
    return _together(found, docs, F.when(F.col("n_removed") > 0, F.col("kept_text")).otherwise(F.col("text")))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' token ids in sequences of 2048, and which documents they are from."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return token_sequences(token_pieces(docs, ranks, keep_ids=True))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_lines),
    ("near_dedup", drop_similar),
    ("substring_dedup", drop_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a folder of tables."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name)
    return docs
