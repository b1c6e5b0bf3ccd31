"""The corpus operators over the tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerforge.llm.bpe import bpe_decode, bpe_encode
from ledgerforge.llm.centroids import nearest_centroids
from ledgerforge.llm.exact import exact_duplicates
from ledgerforge.llm.language_model import score_texts
from ledgerforge.llm.lines import drop_repeated_lines
from ledgerforge.llm.neighbors import largest_products
from ledgerforge.llm.packing import pack, token_pieces
from ledgerforge.llm.simhash import simhash_groups
from ledgerforge.llm.substrings import repeated_words
from ledgerforge.llm.toxicity import toxicity_scores
from ledgerforge.llm.web_text import extract_main_text
from ledgerforge.sources.tables import read_table


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _held_out(remainder: int) -> Column:
    """A fixed fifth of the documents, for measuring what models make of texts they haven't seen."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == remainder, F.lit(False))


def encode_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token ids of every document and the text they decode to, as digests."""
    ranks = _tokenizer("byte_bpe_multi_50k.tiktoken")
    found = bpe_decode(bpe_encode(read_table(spark, tables_dir, "documents"), ranks), ranks)
    return found.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document stands in training sequences of 2048 tokens."""
    return pack(token_pieces(read_table(spark, tables_dir, "documents"), _tokenizer("byte_bpe_50k.tiktoken")))


def remove_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document belong to repeated passages, and a digest of the others."""
    found = repeated_words(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """log10 probability of each document, by word counts and by a language model."""
    found = score_texts(read_table(spark, tables_dir, "documents"), ~_held_out(1))
    return found.select("doc_id", (~F.col("learned")).alias("held_out"), *found.columns[2:])


def remove_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many lines of each document stand in an earlier one too, and a digest of the others."""
    found = drop_repeated_lines(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def _in_steps(spark: SparkSession, tables_dir: str, steps: int) -> DataFrame:
    """Embeddings as integers, ``steps`` to one; those with components missing or not finite are left out."""
    whole = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return read_table(spark, tables_dir, "embeddings").filter(whole).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(steps * x.cast("double"))).alias("vector")
    )


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every fiftieth embedding the five with the largest inner products, in steps of 1/256."""
    vectors = _in_steps(spark, tables_dir, 256)
    return largest_products(vectors.filter("vec_id % 50 = 0"), vectors)


def group_equal_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents with the same text, and the one of each that stays."""
    return exact_duplicates(read_table(spark, tables_dir, "documents"))


def score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is toxic."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    found = toxicity_scores(docs.select("doc_id", "text"), labels, ~_held_out(0))
    return found.select(
        "doc_id", _held_out(0).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )


def group_similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose fingerprints are linked by small differences."""
    return simhash_groups(read_table(spark, tables_dir, "documents"))


def extract_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article of every web page, as plain text, and its length."""
    pages = extract_main_text(read_table(spark, tables_dir, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def cluster_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sixteen clusters of the embeddings with 64 components, in steps of 1/64, after three moves of the centroids."""
    found = nearest_centroids(_in_steps(spark, tables_dir, 64), size=64)
    name = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ",").cast("binary"), 256)
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", name.alias("centroid_sha256"))
