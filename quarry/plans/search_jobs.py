"""Searching and describing the corpus table ``doc_files`` of a table folder."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from quarry.operators import search
from quarry.operators.text import index_tokens
from quarry.plans.text_jobs import corpus, index_term_frequency

# Query texts answered when none are given: a very common word, two words in both orders, punctuation
# and repeated words, another script, no word at all and words that never occur.
DEFAULT_QUERIES = ("pe", "Tor manan", "manan Tor", "pe, riteansel: pe!", "火鳥雲川 ze", " ", "gorfi no-such-word")

# Phrases looked for when none are given.
DEFAULT_PHRASES = ("pe", "pe pe", "pe, riteansel; pe", "теворажи pe", "pe pe pe", " ", "no such phrase")


def ranked_search_from(spark: SparkSession, folder: str, queries: Iterable[str] = DEFAULT_QUERIES) -> DataFrame:
    """The ten most relevant documents for each query text."""
    return search.ranked_search(corpus(spark, folder), queries)


def phrase_search_from(spark: SparkSession, folder: str, phrases: Iterable[str] = DEFAULT_PHRASES) -> DataFrame:
    """The files that hold each phrase, with the number of places and the line of the first."""
    return search.phrase_search(corpus(spark, folder), phrases)


def document_keywords_from(spark: SparkSession, folder: str) -> DataFrame:
    """The ten words that describe each document best."""
    return search.document_keywords(index_term_frequency(corpus(spark, folder)))


def misspelt_words_from(spark: SparkSession, folder: str) -> DataFrame:
    """Probable misspellings in the corpus, with the word that was probably meant."""
    return search.misspelt_words(index_tokens(corpus(spark, folder)))
