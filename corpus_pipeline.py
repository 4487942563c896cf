"""From raw documents to packed training sequences.

Each stage works on what the one before it kept; its result is written before the next one starts,
so a lost executor costs part of one stage. All stages but the last return the columns of the
documents they were given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.llm import near_duplicates, quality_classifier, quality_rules
from quarry.llm.jobs import SURROGATE_KEY, tokenizer_file
from quarry.llm.packing import pack_documents
from quarry.llm.personal_data import pseudonymize
from quarry.llm.tables import read, stored


def keep_classified_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop what the quality classifier rejects: junk and toxic texts."""
    return quality_classifier.keep_good(docs, read(spark, folder, "labels"))


def keep_by_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop what the quality rules reject."""
    return quality_rules.keep_good(docs, read(spark, folder, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of every group of near copies."""
    return near_duplicates.keep_one_of_each_class(docs)


def replace_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Put surrogates in place of personal data."""
    return pseudonymize(docs, SURROGATE_KEY)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the tokenized documents into sequences."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality classifier", keep_classified_good),
    ("quality rules", keep_by_rules),
    ("near duplicates", drop_near_duplicates),
    ("personal data", replace_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a table folder."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
