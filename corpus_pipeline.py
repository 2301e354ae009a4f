"""Corpus preparation: from raw documents to clean, de-duplicated, tokenised training text.

Each stage takes what the one before it kept and is written to the shared work folder before the next
one starts, so a lost executor repeats at most one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepath.llm import decontamination, quality, repeats, simhash, token_codec
from carepath.llm.queries import QUALITY_THRESHOLD, tokenizer_path
from carepath.llm.tables import read_table, written


def keep_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier, fitted on the labelled ones, does not reject."""
    labels = read_table(spark, data_dir, "labels", ["doc_id", "quality"])
    return quality.of_good_quality(docs, quality.fit_quality_model(docs, labels), QUALITY_THRESHOLD)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group whose SimHash fingerprints differ in at most three bits."""
    return simhash.without_near_copies(docs, shingle=3, distance=3)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without passages of 100 bytes that start earlier in the corpus."""
    return repeats.cut_repeats(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return decontamination.without_leaks(docs, read_table(spark, data_dir, "benchmark", ["item_id", "text"]))


def tokenise(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, and whether decoding them gives back its text."""
    path = tokenizer_path("byte_bpe_50k.json")
    rows = docs.select("doc_id", "lang", "source", F.coalesce("text", F.lit("")).alias("text"))
    tokens = token_codec.encode_texts(rows, path, rows.columns)
    decoded = token_codec.decode_ids(tokens.withColumn("held", F.col("ids")), path, [*rows.columns, "held"])
    return decoded.select("doc_id", "lang", "source", F.size("held").cast("long").alias("n_tokens"),
                          F.col("held").alias("ids"), (F.col("decoded") == F.col("text")).alias("round_trip"))


STAGES = [
    ("quality classifier", keep_quality),
    ("SimHash near-dedup", drop_near_copies),
    ("suffix-array dedup", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("BPE encoding and decoding", tokenise),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tokenised documents that all stages kept."""
    docs = spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), "corpus")
    return docs
