"""From raw documents to token ids for training, in five stages.

Each stage takes ``(spark, docs, data_dir)`` and returns a table that is written
before the next stage reads it.  All but the last return documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flightlake.llm.bpe import encode_documents
from flightlake.llm.common import written
from flightlake.llm.jobs import tokenizer_file
from flightlake.llm.language import keep_identified
from flightlake.llm.mixing import mixed_documents
from flightlake.llm.quality import keep_good
from flightlake.llm.simhash import keep_one_of_each
from flightlake.session import table_path


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return keep_good(docs, spark.read.parquet(table_path(data_dir, "labels")))


def identified_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that are in a known language."""
    return keep_identified(docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return keep_one_of_each(docs)


def weighted_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the weights of their sources ask for."""
    return mixed_documents(docs)


def encoded_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document, and the text that they decode to."""
    return encode_documents(docs, tokenizer_file())


STAGES = [
    ("quality", good_documents),
    ("language", identified_documents),
    ("near-duplicates", distinct_documents),
    ("mixing", weighted_documents),
    ("tokens", encoded_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages on the documents of a data folder."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name)
    return docs
