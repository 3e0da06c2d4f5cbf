"""The corpus operators applied to the tables of a data folder.

Each job takes ``(spark, data_dir)``, works on whole tables and returns one row
for every row it read.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlake.llm import bpe, centroids, embedding_dedup, html_text, language, lexical, lm_score, mixing, quality, sharding, simhash, toxicity
from flightlake.session import table_path


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def tokenizer_file(folder: str | None = None) -> str:
    """The byte-level BPE vocabulary in a folder of tokenizers, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page, and its length in characters."""
    found = html_text.extract_text(_table(spark, data_dir, "pages"))
    return found.withColumn("n_chars", F.char_length("text").cast("long"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of them."""
    return language.identify_languages(_table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of every document, learned from labels of three quarters of them."""
    return quality.score_quality(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document, learned from labels of four fifths of them."""
    return toxicity.score_toxicity(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def document_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language-model score of every document, learned from four fifths of them."""
    return lm_score.score_texts(_table(spark, data_dir, "documents"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many tokens every document has, with digests of its token ids and of the text they decode to."""
    found = bpe.encode_documents(_table(spark, data_dir, "documents"), tokenizer_file())
    return found.select("doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a mix of all sources, weighted 3, 1, 2 in turn and half as large again as the corpus, takes of every document."""
    return mixing.mix_sources(_table(spark, data_dir, "documents"))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SimHash fingerprint of every document and the group of near-duplicates that it belongs to."""
    return simhash.near_duplicates(_table(spark, data_dir, "documents"))


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of near-duplicate embeddings within each label."""
    return embedding_dedup.link_embeddings(_table(spark, data_dir, "embeddings"))


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster of every usable embedding, with distances and the digest of its centroid."""
    return centroids.cluster_vectors(_table(spark, data_dir, "embeddings"))


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best, to find leaked passages."""
    return lexical.search(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight shards of even bytes for all documents, with equal texts together; a ninth shard would move rows freely, so none is told."""
    found = sharding.shard_documents(_table(spark, data_dir, "documents"))
    return found.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
