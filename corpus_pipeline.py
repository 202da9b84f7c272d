"""A training corpus from raw documents: identify, deduplicate, decontaminate and pack.

Each stage gets what its predecessor kept and returns the documents that stay, with all their
columns; the last returns packed training sequences. ``run`` writes each result as a table in
the shared work folder and reads it again, so a lost executor never repeats earlier stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from capsight.llm import decontamination, exact_dedup, language_id, near_dedup, packing
from capsight.llm.frames import documents, text_or_empty, without, written
from capsight.llm.jobs import added_tokens, vocabulary_file
from capsight.session import prepare


def in_known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that aren't text in any language.

    Without labelled documents no language can be learned; only texts without letters go then.
    """
    prepare(spark)
    ranks = vocabulary_file("byte_bpe_multi_50k.tiktoken")
    languages, model = language_id.learn(docs.where(~language_id.held_out()), ranks)
    if not languages:
        return docs.where(text_or_empty().rlike(r"\p{L}"))
    found = language_id.identify(docs, ranks, languages, model)
    return without(docs, written(found.where(F.col("lang_pred") == language_id.UNKNOWN), "no-language"))


def without_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each text."""
    prepare(spark)
    return exact_dedup.drop_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    prepare(spark)
    return without(docs, written(near_dedup.near_duplicates(docs).where("not kept"), "near-copies"))


def without_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold benchmark items."""
    prepare(spark)
    items = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return without(docs, written(decontamination.contaminated(docs, items), "benchmark-leaks"))


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the documents' tokens into training sequences."""
    prepare(spark)
    return packing.pack(docs, vocabulary_file("byte_bpe_50k.tiktoken"), added_tokens("byte_bpe_50k.json"))


STAGES = [
    ("language ID", in_known_language),
    ("exact dedup", without_copies),
    ("near dedup", without_near_copies),
    ("benchmark decontamination", without_benchmark),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = documents(spark, data_dir)
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
