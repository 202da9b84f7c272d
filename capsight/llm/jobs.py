"""The corpus operators with production parameters, each over a folder of tables."""

from __future__ import annotations

import json
import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from capsight.llm import (
    decontamination,
    exact_dedup,
    language_id,
    near_dedup,
    packing,
    passages,
    personal_data,
    quality,
    secret_scan,
    sharding,
)
from capsight.llm.frames import documents


def vocabulary_file(name: str, folder: str | None = None) -> bytes:
    """The content of a public tokenizer file; ``folder`` defaults to TOKENIZER_DIR."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes()


def added_tokens(name: str) -> dict[str, int]:
    """The whole tokens that a public tokenizer file adds to its vocabulary, with their ids."""
    return {t["content"]: t["id"] for t in json.loads(vocabulary_file(name))["added_tokens"]}


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the one that stays of all documents with its text."""
    return exact_dedup.exact_duplicates(documents(spark, data_dir))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its place in one of 24 shards of near-equal bytes."""
    return sharding.shard_documents(documents(spark, data_dir), shards=24)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, also with other numbers, names or units."""
    return decontamination.contaminated(
        documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its group of documents that share 80 % of their 5-word n-grams."""
    return near_dedup.near_duplicates(documents(spark, data_dir)).drop("kept", "text_key")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its quality score, learned from the labelled ones."""
    docs = documents(spark, data_dir)
    return quality.score(docs, quality.fit(docs, spark.read.parquet(f"{data_dir}/labels.parquet")))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its language, learned from two thirds of the documents."""
    docs, ranks = documents(spark, data_dir), vocabulary_file("byte_bpe_multi_50k.tiktoken")
    languages, model = language_id.learn(docs.where(~language_id.held_out()), ranks)
    return language_id.identify(docs, ranks, languages, model).drop("text_key")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the secrets in its text."""
    return secret_scan.find_secrets(documents(spark, data_dir))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the personal data in its text."""
    return personal_data.find_personal_data(documents(spark, data_dir))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of 50 words and more that occur in several documents."""
    return passages.repeated_passages(documents(spark, data_dir))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents' tokens packed into sequences of 1024."""
    return packing.pack(documents(spark, data_dir), vocabulary_file("byte_bpe_50k.tiktoken"),
                        added_tokens("byte_bpe_50k.json"))
