"""Ready-made jobs over a data folder of training tables, each a function of session and folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepath.llm import (centroids, decontamination, lattice, quality, repeats, sharding, simhash, token_codec, token_counts,
                          token_files, url_filter, warc)
from carepath.llm.tables import read_table, whole_text, written
from carepath.session import scratch_path

TOKEN_LIMIT = 2048
QUALITY_THRESHOLD = 0.3
URL_RULES = [
    url_filter.UrlRule("net/", "block"),
    url_filter.UrlRule("example.net/en/", "allow"),
    url_filter.UrlRule("example.com/de/", "block"),
    url_filter.UrlRule("org/fr/", "allow"),
]


def tokenizer_path(name: str) -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document and decode it again: token count and digests of the ids and the text."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    path = tokenizer_path("byte_bpe_50k.json")
    tokens = token_codec.encode_texts(docs, path, ["doc_id"]).select(
        "doc_id", "ids", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"))
    return token_codec.decode_ids(tokens, path, ["doc_id", "n_tokens", "ids_sha256"]).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the context of ``TOKEN_LIMIT`` tokens."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"]).withColumn(
        "n_bytes", F.octet_length(whole_text()).cast("long"))
    counted = token_counts.count_tokens(docs, tokenizer_path("word_bpe_49k.json"), ["doc_id", "n_bytes"])
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by URL rules and, where none fits, by the language-model ratio."""
    pages = read_table(spark, data_dir, "pages", ["page_id", "url"])
    return url_filter.judge_urls(pages, URL_RULES).withColumnRenamed("id", "page_id")


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-copy group of every document."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    return simhash.simhash_groups(docs, shingle=3, distance=3).select(
        F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document from a model that never sees a fifth of the labels."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    labels = read_table(spark, data_dir, "labels", ["doc_id", "quality"])
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 0
    model = quality.fit_quality_model(docs, labels.where(~held_out))
    return quality.score_quality(docs, model, ["doc_id"]).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"))


def page_archive_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages as WARC files in the shared work folder and list the records read back."""
    pages = read_table(spark, data_dir, "pages", ["page_id", "url", "html"])
    archives = written(warc.archive_pages(pages, scratch_path(spark, "archives")), "archive-list")
    return warc.read_archives(spark, archives).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def near_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of near copies and group of every embedding, at a cosine of 0.9 or more."""
    return lattice.near_vectors(read_table(spark, data_dir, "embeddings", ["vec_id", "embedding"]))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document, in eight shards of nearly equal bytes."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    return sharding.assign_shards(docs, shards=8).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain a benchmark item, exactly or slightly edited, with the item's id."""
    return decontamination.find_leaks(read_table(spark, data_dir, "documents", ["doc_id", "text"]),
                                      read_table(spark, data_dir, "benchmark", ["item_id", "text"]))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of every document without passages of 100 bytes that start earlier in the corpus."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    return repeats.without_repeats(docs, ["doc_id"]).select(
        "doc_id", (F.octet_length("kept") + F.col("n_removed")).cast("long").alias("n_bytes"), "n_removed",
        "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token ids of all documents to files in the shared work folder and list what they hold.

    ``start`` is a document's place in the whole row of ids. Each document ends with the id 1.
    """
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    files = written(token_files.write_token_files(docs, tokenizer_path("word_bpe_49k.json"),
                                                  scratch_path(spark, "token-ids"), end_id=1), "token-file-list")
    return token_files.read_token_files(files).select(
        "doc_id", "start", F.floor(F.octet_length("ids") / 4).alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster of every embedding among forty, with its distance to the centroid."""
    return centroids.cluster_vectors(read_table(spark, data_dir, "embeddings", ["vec_id", "embedding"]), length=64)
