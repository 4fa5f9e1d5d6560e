"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, sf_dir) and returns a DataFrame. ``run`` writes every stage's result as a table, which
the next stage reads, so a lost executor repeats part of one stage at most. All stages but the last return the
columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylake.config import materialize, release
from staylake.llm.language_id import identify_languages, train_language_models
from staylake.llm.line_dedup import remove_shared_blocks
from staylake.llm.near_dedup import near_duplicates
from staylake.llm.packing import pack_documents
from staylake.llm.queries import RANKS_FILE, documents
from staylake.llm.source_mixing import mix_sources
from staylake.llm.text import word_count

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that look like none of the languages labelled in ``docs``; the others get the language found."""
    found = identify_languages(docs, train_language_models(docs)).filter("not rejected").select("doc_id", "lang_pred")
    return docs.join(found, "doc_id").withColumn("lang", F.col("lang_pred")).select(COLUMNS)


def own_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Removes blocks of lines taken from earlier documents, and documents of which nothing is left.

    Copies and edited versions of whole documents stay as they are, since the next stage picks one of each group.
    """
    clean = remove_shared_blocks(docs, keep_versions=True).filter("n_removed_lines = 0 or text rlike '[^\\\\x20\\\\x09-\\\\x0D]'")
    return docs.drop("text", "n_chars").join(clean.select("doc_id", "text"), "doc_id").withColumn(
        "n_chars", F.length("text").cast("long")).select(COLUMNS)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return docs.join(near_duplicates(docs).filter("kept").select("doc_id"), "doc_id", "left_semi").select(COLUMNS)


def weighted_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes each document as often as the source mix asks for. A copy gets a doc_id of its own, above all others."""
    mix = mix_sources(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))).filter("copies > 0").select("doc_id", "copies")
    above = (docs.agg(F.max("doc_id")).first()[0] or 0) + 1
    copy = F.explode(F.sequence(F.lit(0), F.col("copies").cast("int") - 1)).alias("copy")
    return docs.join(mix.select("doc_id", copy), "doc_id").withColumn("doc_id", F.col("doc_id") + F.col("copy") * above).select(COLUMNS)


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places every document's tokens in training sequences of 2,048 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE), 2048)


STAGES = [
    ("language ID", known_languages),
    ("line dedup", own_lines),
    ("near dedup", distinct_documents),
    ("source mixing", weighted_sources),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed sequences of a folder's whole ``documents`` table."""
    docs = documents(spark, sf_dir)
    for _, stage in STAGES:
        result = materialize(stage(spark, docs, sf_dir))
        release(docs)
        docs = result
    return docs
