"""Quality rules with cutoffs whose false rejections are bounded on labelled documents.

Fixed limits reject very short and very repetitive texts. Further rules compare one measure of a
text with a cutoff that is chosen per stratum (by default the language): going from lenient to
strict, a cutoff is certified while an exact binomial test on the labelled good documents shows
that it rejects less than the allowed share of them. Strata with too few labelled good documents
for any certificate are pooled and get common cutoffs. The tests share one error level, divided by
the number of strata (the pool is one more) and rules; within a rule the fixed order needs no
further correction.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from quarry.llm.tables import stored
from quarry.llm.word_hashes import IS_SPACE, windows, word_hashes

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

#: Cutoffs tried for every rule, from lenient to strict; a text at or above the cutoff is rejected.
CUTOFFS = {
    "symbols_per_char": (0.5, 0.4, 0.3, 0.2, 0.15, 0.1, 0.08, 0.06, 0.05, 0.04, 0.03, 0.02),
    "dup_lines_per_word": (0.2, 0.15, 0.1, 0.08, 0.06, 0.05, 0.04, 0.03, 0.02, 0.01),
    "repeated_words": (0.2, 0.15, 0.1, 0.08, 0.06, 0.05, 0.04, 0.03, 0.02),
    "chars_per_word": (40.0, 30.0, 25.0, 20.0, 18.0, 16.0, 14.0, 12.0, 11.0, 10.0),
}


def _measure(text: str) -> tuple[int, int, int, int, int]:
    data = np.frombuffer(text.encode(), np.uint8)
    words = word_hashes(data)
    characters = np.count_nonzero(((data & 0xC0) != 0x80) & ~IS_SPACE[data])
    lines = [line for line in text.split("\n") if line.strip(" \t\n\v\f\r")]
    _, which, times = np.unique(windows(words, 5), return_inverse=True, return_counts=True)
    repeated = np.flatnonzero(times[which] > 1)
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, repeated, 1)
    np.add.at(edges, repeated + 5, -1)
    covered = np.count_nonzero(np.cumsum(edges))
    symbols = np.count_nonzero(SYMBOLS[data])
    return len(words), characters, symbols, len(lines) - len(set(lines)), covered


@F.arrow_udf(StructType([StructField(name, LongType()) for name in MEASURES]))
def text_measures(texts: pa.Array) -> pa.Array:
    """Words, their characters, symbols, repeated lines and words in repeated 5-word windows."""
    rows = [_measure(text.as_py() or "") for text in texts]
    columns = [pa.array(c, pa.int64()) for c in zip(*rows)] or [pa.array([], pa.int64())] * 5
    return pa.StructArray.from_arrays(columns, names=list(MEASURES))


def base_failed(m: Column) -> Column:
    """Fewer than ten words, or over a fifth of them in repeated windows."""
    return (m["n_words"] < 10) | (100 * m["n_repeat_words"] > 20 * m["n_words"])


def rule_values(m: Column) -> dict[str, Column]:
    """The measure that each rule compares with its cutoff; 0 for texts without words."""
    words, chars = F.greatest(m["n_words"], F.lit(1)), F.greatest(m["word_chars"], F.lit(1))
    return {
        "symbols_per_char": m["n_symbols"] / chars,
        "dup_lines_per_word": m["n_dup_lines"] / words,
        "repeated_words": m["n_repeat_words"] / words,
        "chars_per_word": m["word_chars"] / words,
    }


def at_most(k: int, n: int, share: float) -> float:
    """The probability of at most ``k`` successes in ``n`` trials of probability ``share``."""
    i = np.arange(1, min(k, n) + 1, dtype=float)
    steps = np.log((n - i + 1) / i) + np.log(share / (1 - share))
    logs = n * np.log1p(-share) + np.concatenate([[0.0], np.cumsum(steps)])
    return float(min(1.0, np.exp(logs - logs.max()).sum() * np.exp(logs.max())))


def choose_cutoff(
    cutoffs: tuple[float, ...], n_good: int, good: list[int], bad: list[int], share: float, level: float
) -> float | None:
    """The certified cutoff that rejects most bad documents, a good one counting as ten.

    ``good`` and ``bad`` count the labelled documents each cutoff rejects. None: no cutoff is
    certified or none gains anything.
    """
    best, gain = None, 0
    for cutoff, wrong, right in zip(cutoffs, good, bad):
        if not n_good or at_most(wrong, n_good, share) > level:
            break
        if right - 10 * wrong > gain:
            best, gain = cutoff, right - 10 * wrong
    return best


def certified_cutoffs(
    labelled: DataFrame, stratum: str, share: float = 0.01, level: float = 0.05
) -> DataFrame:
    """A cutoff (or null) for every rule: one row per large stratum and one, ``pooled``, for the rest.

    ``labelled`` holds ``measures``, the stratum and ``good`` (boolean). With probability
    ``1 - level`` no rule rejects more than ``share`` of the good documents of any large stratum,
    nor of the pool. The guarantee of the pool holds for its documents together, not for each of
    its strata. A pool that is itself too small gets no cutoffs.
    """
    values = rule_values(F.col("measures"))
    rejected = {
        f"{rule}_{kind}": F.array(
            *(F.count_if((values[rule] >= c) & (F.col("good") == F.lit(kind == "good"))) for c in cs)
        )
        for rule, cs in CUTOFFS.items()
        for kind in ("good", "bad")
    }
    counts = labelled.groupBy(F.col(stratum).alias("stratum")).agg(
        F.count_if("good").alias("n_good"), *(c.alias(n) for n, c in rejected.items())
    )
    counts = stored(counts, "rule-counts")
    tests = (counts.count() + 1) * len(CUTOFFS)
    # With fewer good documents not even a cutoff that rejects none of them can be certified.
    enough = math.ceil(math.log(level / tests) / math.log1p(-share))
    large = counts.filter(F.col("n_good") >= enough).withColumn("pooled", F.lit(False))
    sums = {
        name: F.array(*(F.sum(F.col(name)[i]) for i in range(len(CUTOFFS[name.rpartition("_")[0]]))))
        for name in rejected
    }
    pool = counts.filter(F.col("n_good") < enough).agg(
        F.sum("n_good").alias("n_good"), *(total.alias(name) for name, total in sums.items())
    )
    pool = pool.withColumns(
        {"stratum": F.lit(None).cast(counts.schema["stratum"].dataType), "pooled": F.lit(True)}
    )

    def chosen(rule: str) -> Column:
        @F.arrow_udf("double")
        def choose(n_good: pa.Array, good: pa.Array, bad: pa.Array) -> pa.Array:
            rows = zip(n_good.to_pylist(), good.to_pylist(), bad.to_pylist())
            return pa.array(
                [choose_cutoff(CUTOFFS[rule], *row, share, level / tests) for row in rows], pa.float64()
            )

        return choose("n_good", f"{rule}_good", f"{rule}_bad").alias(rule)

    groups = large.unionByName(pool)
    return stored(groups.select("stratum", "pooled", *map(chosen, CUTOFFS)), "rule-cutoffs")


def judge(measured: DataFrame, cutoffs: DataFrame, stratum: str) -> DataFrame:
    """Add ``kept``: false if a fixed limit or a certified cutoff of the stratum rejects the text.

    Strata without a row of their own, also those without any label, have the cutoffs of the pool.
    """
    m = F.col("measures")
    rejects = [
        F.coalesce(value >= F.col(f"cutoffs.{rule}"), F.lit(False))
        for rule, value in rule_values(m).items()
    ]
    rejected = base_failed(m)
    for reject in rejects:
        rejected = rejected | reject
    own = cutoffs.filter("not pooled").select(
        F.col("stratum").alias("rule_stratum"), F.struct(*CUTOFFS).alias("own_cutoffs")
    )
    pool = cutoffs.filter("pooled").select(F.struct(*CUTOFFS).alias("pool_cutoffs"))
    joined = measured.join(own, measured[stratum].eqNullSafe(own["rule_stratum"]), "left")
    joined = joined.crossJoin(F.broadcast(pool))
    joined = joined.withColumn("cutoffs", F.coalesce("own_cutoffs", "pool_cutoffs"))
    return joined.withColumn("kept", ~rejected).drop(
        "rule_stratum", "own_cutoffs", "pool_cutoffs", "cutoffs"
    )


def rule_verdicts(
    docs: DataFrame, labels: DataFrame, stratum: str = "lang", share: float = 0.01
) -> DataFrame:
    """Measures and verdict of every document.

    ``docs`` has ``doc_id``, ``text`` and the stratum; ``labels`` has ``doc_id`` and ``quality``
    (1 good, 0 bad, null ignored). Null and empty texts have no words and fail. Repeated rows are
    judged alike and all returned; null ids and null strata are kept, the latter as a stratum of
    their own. Without labels only the fixed limits decide. Other columns are ignored.
    """
    measured = docs.select("doc_id", F.col(stratum), text_measures("text").alias("measures"))
    measured = stored(measured, "measures")
    cutoffs = certified_cutoffs(with_labels(measured, labels), stratum, share)
    return judge(measured, cutoffs, stratum).select(
        "doc_id", "measures.*", base_failed(F.col("measures")).alias("base_failed"), "kept"
    )


def with_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The labelled documents with ``good``."""
    good = labels.filter("quality is not null").select("doc_id", (F.col("quality") == 1).alias("good"))
    return docs.join(good, "doc_id")


def keep_good(docs: DataFrame, labels: DataFrame, stratum: str = "lang", share: float = 0.01) -> DataFrame:
    """The documents that pass, with their own columns; cases are decided as in rule_verdicts."""
    measured = docs.select(
        F.struct(*docs.columns).alias("doc"), F.col("doc_id"), F.col(stratum), text_measures("text").alias("measures")
    )
    # Texts are measured once; labels meet the numbers only.
    measured = stored(measured, "measured-documents")
    cutoffs = certified_cutoffs(with_labels(measured.drop("doc"), labels), stratum, share)
    return judge(measured, cutoffs, stratum).filter("kept").select("doc.*")
