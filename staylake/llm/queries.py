"""Each corpus operator applied to a folder's whole ``documents`` table, with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylake.llm.exact_dedup import exact_duplicates
from staylake.llm.language_id import identify_languages, train_language_models
from staylake.llm.license_scan import scan_licenses
from staylake.llm.line_dedup import remove_shared_blocks
from staylake.llm.near_dedup import near_duplicates
from staylake.llm.packing import pack_documents
from staylake.llm.quality_rules import quality_rules
from staylake.llm.repeated_bytes import remove_repeated_bytes
from staylake.llm.source_mixing import mix_sources
from staylake.llm.text import word_count
from staylake.llm.toxicity import learn_toxicity, score_toxicity

RANKS_FILE = "byte_bpe_50k.tiktoken"


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")


def held_out(parts: int, part: int):
    """Whether a document is kept out of training: one of ``parts`` equal shares, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == part


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents pass the base rules and their group's learned limits."""
    return quality_rules(documents(spark, tables_dir))


def training_sequences(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens; ``tokenizer_dir`` defaults to TOKENIZER_DIR."""
    return pack_documents(documents(spark, tables_dir), os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS_FILE), 2048)


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 80 % of their word pairs."""
    return near_duplicates(documents(spark, tables_dir), width=2, percent=80)


def exact_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents with identical texts."""
    return exact_duplicates(documents(spark, tables_dir))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each document enters a mix that weights its source 1, 2 or 3."""
    docs = documents(spark, tables_dir)
    return mix_sources(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")))


def without_repeated_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without 100-byte strings seen earlier, as counts and a digest."""
    return remove_repeated_bytes(documents(spark, tables_dir), length=100).drop("kept_bytes")


def without_shared_blocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the blocks of lines it shares with earlier documents."""
    return remove_shared_blocks(documents(spark, tables_dir))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's language by models learned from labelled documents, a quarter of which are held out."""
    docs = documents(spark, tables_dir)
    found = identify_languages(docs, train_language_models(docs.filter(~held_out(4, 2))))
    return found.select("doc_id", held_out(4, 2).alias("held_out"), *found.columns[1:])


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's toxicity by a model learned from labelled documents, a quarter of which are held out."""
    docs, labels = documents(spark, tables_dir), spark.read.parquet(f"{tables_dir.rstrip('/')}/labels.parquet")
    found = score_toxicity(docs, learn_toxicity(docs, labels.filter(~held_out(4, 2))))
    return found.select("doc_id", held_out(4, 2).alias("held_out"), *found.columns[1:])


def source_file_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licence of every file of all code repositories, which are the top folders of the paths."""
    files = spark.read.parquet(f"{tables_dir.rstrip('/')}/source_files.parquet")
    return scan_licenses(files.select("file_id", F.concat_ws("/", "repo", "path").alias("path"), "text"))
