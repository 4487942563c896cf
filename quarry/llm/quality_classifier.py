"""Document quality from a text classifier combined with the record of the document's site.

A logistic regression on hashed words gives every document its own evidence. Sites are judged by
the documents they hold: the mean evidence of a host is pulled towards that of the whole corpus,
and the mean of a path towards its host, the more the fewer documents there are. How strongly is
estimated from how much large groups differ. The two are combined as independent odds.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.tables import stored
from quarry.llm.word_hashes import word_hashes

#: Labelled documents the classifier is fitted on at most.
TRAINING_ROWS = 20_000
#: Words are told apart by this many hash values.
FEATURES = 1 << 15
#: Documents whose probability of being good is below this are rejected.
REJECT_BELOW = 0.5
#: Characters that count as words of their own; digits and underscores only separate words.
SIGN, DIGITS = re.compile(r"([^\w\s])"), re.compile(r"[\d_]+")


def word_features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The hashed words and signs of a text and how often each occurs, scaled to length 1."""
    words = SIGN.sub(r" \1 ", DIGITS.sub(" ", text.lower()))
    hashes = word_hashes(np.frombuffer(words.encode(), np.uint8)) % np.uint64(FEATURES)
    places, counts = np.unique(hashes.astype(np.int64), return_counts=True)
    return places, counts / max(np.linalg.norm(counts), 1.0)


def fit_classifier(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> tuple[np.ndarray, float] | None:
    """Weights and intercept, fitted on at most ``rows`` labelled documents with the lowest id hashes.

    Good means ``quality`` 1 and not ``toxic``. None if the labels hold only one of the classes.
    """
    good = (F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)
    chosen = (
        labels.filter("quality is not null")
        .select("doc_id", good.cast("double").alias("good"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"), "good")
        .limit(rows)
    )

    @F.udf(returnType=VectorUDT())
    def features(text):
        return SparseVector(FEATURES, *word_features(text))

    # ``rows`` bounds what is broadcast.
    sample = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(chosen), "doc_id")
    sample = stored(sample.repartition(32).select("good", features("text").alias("features")), "classifier-sample")
    if sample.select("good").distinct().count() < 2:
        return None
    model = LogisticRegression(labelCol="good", maxIter=50, regParam=1e-5).fit(sample)
    return model.coefficients.toArray(), model.intercept


def text_evidence(model: tuple[np.ndarray, float]):
    """A column function: the probability that a text is good, as the classifier sees it."""
    weights, intercept = model

    @F.arrow_udf("double")
    def evidence(texts: pa.Array) -> pa.Array:
        odds = []
        for text in texts:
            places, counts = word_features(text.as_py() or "")
            odds.append(weights[places] @ counts + intercept)
        return pa.array(1 / (1 + np.exp(-np.clip(odds, -50, 50))), pa.float64())

    return evidence


def _log_odds(p: Column) -> Column:
    return F.ln(p / (1 - p))


def _sites(scored: DataFrame, host: str, path: str) -> tuple[DataFrame, float, float, float]:
    """Documents and summed evidence of each path and its host, the corpus's mean and two pulls.

    The pull of a parent is the spread of documents within groups over the spread between groups,
    in documents; there is one for hosts and one for paths.
    """
    paths = scored.groupBy(F.col(host).alias("site_host"), F.col(path).alias("site_path"))
    paths = stored(paths.agg(F.count("*").alias("n"), F.sum("evidence").alias("good")), "site-paths")
    hosts = paths.groupBy(F.col("site_host").alias("of_host")).agg(F.sum("n").alias("host_n"), F.sum("good").alias("host_good"))
    corpus = hosts.select(F.sum("host_good") / F.sum("host_n")).first()[0] or 0.5
    corpus = min(max(corpus, 1e-6), 1 - 1e-6)

    def pull(groups: DataFrame, n: str, good: str, parent: Column) -> float:
        mean = F.col(good) / F.col(n)
        spread = F.sum(F.col(n) * (mean - parent) ** 2) / F.sum(n)
        noise = F.count("*") * corpus * (1 - corpus) / F.sum(n)
        between = groups.select(F.greatest(spread - noise, F.lit(1e-4))).first()[0] or 1e-4
        return max(1.0, corpus * (1 - corpus) / between)

    host_pull = pull(hosts, "host_n", "host_good", F.lit(corpus))
    both = paths.join(hosts, F.col("site_host").eqNullSafe(F.col("of_host"))).drop("of_host")
    host_share = (F.col("host_good") + host_pull * corpus) / (F.col("host_n") + host_pull)
    return stored(both, "sites"), corpus, host_pull, pull(both, "n", "good", host_share)


def classify(
    docs: DataFrame, labels: DataFrame, host: str = "source", path: str = "lang", keep: list[str] | None = None
) -> DataFrame:
    """``doc, quality`` of every document.

    ``doc`` is the whole row, or its columns ``keep`` (host and path among them). ``quality`` holds
    the evidence of the text, the shares of good documents among the others of its host and path,
    the combined probability and ``kept``. ``docs`` has ``doc_id``, ``text`` and the columns that name a
    document's host and the part of it (``path``). Null and empty texts are judged as texts without
    words; null hosts and paths form groups of their own; repeated rows are judged alike. If the
    labels cannot train a classifier, every document keeps a probability of 0.5 and stays.
    """
    model = fit_classifier(docs, labels)
    evidence = text_evidence(model)("text") if model else F.lit(0.5)
    certain = F.least(F.greatest(evidence, F.lit(1e-6)), F.lit(1 - 1e-6))
    scored = docs.select(F.struct(*(keep or docs.columns)).alias("doc"), certain.alias("evidence"))
    scored = stored(scored, "classified")
    names = scored.select(F.col(f"doc.{host}").alias("h"), F.col(f"doc.{path}").alias("p"), "evidence")
    sites, corpus, host_pull, path_pull = _sites(names, "h", "p")
    joined = scored.join(
        sites,
        F.col(f"doc.{host}").eqNullSafe(F.col("site_host")) & F.col(f"doc.{path}").eqNullSafe(F.col("site_path")),
        "left",
    )
    own = F.col("evidence")  # a document is no evidence about its own site
    host_share = (F.col("host_good") - own + host_pull * corpus) / (F.col("host_n") - 1 + host_pull)
    joined = joined.withColumn("host_share", host_share)
    path_share = (F.col("good") - own + path_pull * F.col("host_share")) / (F.col("n") - 1 + path_pull)
    joined = joined.withColumn("path_share", path_share)
    probability = 1 / (1 + F.exp(_log_odds(F.lit(corpus)) - _log_odds(own) - _log_odds(F.col("path_share"))))
    return joined.select(
        "doc",
        F.struct(
            "evidence", "host_share", "path_share", probability.alias("probability"),
            (probability >= REJECT_BELOW).alias("kept"),
        ).alias("quality"),
    )


def keep_good(docs: DataFrame, labels: DataFrame, host: str = "source", path: str = "lang") -> DataFrame:
    """The documents that the classifier and their site speak for, with their own columns."""
    return classify(docs, labels, host, path).filter("quality.kept").select("doc.*")
