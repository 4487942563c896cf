"""Whitening and exact search of vectors against numpy on the whole table."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm.bit_sliced_search import largest_products
from quarry.llm.whitening import whiten

SCHEMA = "vec_id long, embedding array<float>, label int"


def table(spark, vectors):
    return spark.createDataFrame([(i, None if v is None else [None if x is None else float(x) for x in v], 1) for i, v in vectors], SCHEMA)


@pytest.fixture(scope="module")
def odd_vectors():
    """Random vectors with repeats, a null, and null and infinite entries, and one of another length."""
    random = np.random.default_rng(2)
    good = (random.normal(size=(300, 12)) @ random.normal(size=(12, 12)) / 9).astype(np.float32)
    good[200:240] = good[7]
    rows = list(enumerate(good))
    return good, rows + [(900, None), (901, [None] * 12), (902, [np.inf] * 12), (903, [np.nan] * 12), (904, [0.5] * 3), (905, [])]


def test_whitening_matches_numpy(spark, odd_vectors):
    good, rows = odd_vectors
    found = whiten(table(spark, rows).withColumn("n", F.lit("x")), components=5).toPandas()
    x = np.floor(1024 * good.astype(float)).astype(np.int64) + 100_000
    n = len(x)
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    wanted = ((x - x.mean(axis=0)) @ vectors / np.sqrt(values))[:, ::-1]
    assert len(found) == 5 * n and set(found.n) == {n} and found.identity_error.max() < 1e-9
    for component, part in found.groupby("component"):
        part = part.sort_values("vec_id")
        assert (part.deviation == ((n * x - x.sum(axis=0)) ** 2).sum(axis=1)).all()
        signed = part.whitened * np.sign(part.whitened.iloc[0] * wanted[0, component - 1])
        assert np.allclose(signed, wanted[:, component - 1], atol=1e-8)
        assert np.allclose(part.explained, values[-component] / values.sum())


def test_whitening_without_spread_gives_no_rows(spark):
    assert whiten(table(spark, [])).count() == 0
    assert whiten(table(spark, [(1, [1, 2])])).count() == 0
    line = whiten(table(spark, [(i, [i, 2 * i, 0]) for i in range(5)])).toPandas()
    assert set(line.component) == {1} and np.allclose(line.explained, 1)


def test_largest_products_match_a_full_comparison(spark, odd_vectors):
    good, rows = odd_vectors
    found = largest_products(table(spark, rows + [(905, [1.0] * 12)] * 2), F.col("vec_id") % 20 == 0, k=15)
    got = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in found.collect()}
    ids = np.append(np.arange(len(good)), [905, 905])
    whole = np.floor(64 * np.vstack([good, np.ones((2, 12))]).astype(float)).astype(int)
    want = {}
    for query in range(0, len(good), 20):
        scores = whole @ whole[query]
        best = [i for i in np.lexsort((ids, -scores)) if ids[i] != query][:15]
        want |= {(query, place): (ids[i], scores[i]) for place, i in enumerate(best, 1)}
    assert got == want


def test_few_or_no_vectors_are_searched_too(spark):
    everyone = F.lit(True)
    assert largest_products(table(spark, []), everyone).count() == 0
    assert largest_products(table(spark, [(1, [1.0])]), everyone).count() == 0
    found = largest_products(table(spark, [(1, [0.0]), (2, [-1.0]), (3, [0.0])]), everyone).collect()
    assert sorted(tuple(r) for r in found) == [(1, 1, 2, 0), (1, 2, 3, 0), (2, 1, 1, 0), (2, 2, 3, 0), (3, 1, 1, 0), (3, 2, 2, 0)]
