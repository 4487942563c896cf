"""The operators applied to whole tables: each function takes a session and a table folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.bit_sliced_search import largest_products
from quarry.llm.byte_bpe import encode_texts, round_trip_digests
from quarry.llm.embedding_duplicates import near_duplicate_vectors
from quarry.llm.html_text import extract_text
from quarry.llm.near_duplicates import near_duplicate_classes
from quarry.llm.packing import pack_documents
from quarry.llm.personal_data import pseudonymize
from quarry.llm.quality_classifier import classify
from quarry.llm.quality_rules import rule_verdicts
from quarry.llm.tables import read
from quarry.llm.token_counts import count_tokens
from quarry.llm.whitening import whiten

#: Set SURROGATE_KEY to a secret of your own: who knows the key can test guesses.
SURROGATE_KEY = os.environ.get("SURROGATE_KEY", "documents")


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into as few 2048-token sequences as the best-fit rounds find."""
    return pack_documents(read(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))


def byte_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """All documents encoded by byte-level BPE and decoded again, as digests."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    return round_trip_digests(encode_texts(read(spark, folder, "documents"), ranks), ranks)


def quality_rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The quality rules' measures and verdict for every document."""
    return rule_verdicts(read(spark, folder, "documents"), read(spark, folder, "labels"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Words and unigram tokens of every document."""
    return count_tokens(read(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Classes of documents that share 85 % of their 3-word shingles."""
    return near_duplicate_classes(read(spark, folder, "documents"), shingle_words=3, percent=85)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return extract_text(read(spark, folder, "pages"))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Classes of vectors of one label with a cosine of at least 0.98."""
    return near_duplicate_vectors(read(spark, folder, "embeddings"))


def classified_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The classifier's and the sites' evidence for every document, and the verdict."""
    docs, labels = read(spark, folder, "documents"), read(spark, folder, "labels")
    verdicts = classify(docs, labels, keep=["doc_id", "source", "lang"])
    return verdicts.select("doc.doc_id", "doc.source", "doc.lang", "quality.*")


def pseudonymized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with surrogates in place of personal data."""
    return pseudonymize(read(spark, folder, "documents"), SURROGATE_KEY)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """All vectors along their eight leading principal components."""
    return whiten(read(spark, folder, "embeddings"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 largest inner products of every twentieth vector with all others."""
    return largest_products(read(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)
