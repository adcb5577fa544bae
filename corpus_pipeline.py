"""Training corpus from raw documents: filter, deduplicate, pack.

Every stage takes the documents that the one before kept.  All stages but the
last return documents with their own columns; the last returns the pieces of the
packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trackwash.llm.languages import keep_identified, train_on
from trackwash.llm.near_duplicates import keep_one_per_class
from trackwash.llm.packing import pack_documents
from trackwash.llm.passages import remove_passages, shared_passages
from trackwash.llm.quality import QualityRules, keep_good, language_references
from trackwash.llm.tokens import tokenizer_path
from trackwash.session import new_work_dir
from trackwash.sources.tables import read_table


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return keep_good(docs, QualityRules(language_references(docs)))


def identified_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return keep_identified(docs, train_on(docs))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return keep_one_per_class(docs)


def without_shared_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return remove_passages(docs, shared_passages(docs))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return pack_documents(docs, tokenizer_path("byte_bpe_50k.json"))


STAGES = [
    ("quality rules", good_quality),
    ("language", identified_language),
    ("near duplicates", without_near_duplicates),
    ("shared passages", without_shared_passages),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each one's result is written and read again."""
    docs, folder = read_table(spark, sf_dir, "documents"), new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
