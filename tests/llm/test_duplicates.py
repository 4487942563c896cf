"""Near-duplicate texts and vectors against comparisons of all pairs."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm import near_duplicates
from quarry.llm.components import connected_components
from quarry.llm.embedding_duplicates import near_duplicate_vectors
from quarry.llm.near_duplicates import band_count, keep_one_of_each_class, near_duplicate_classes


def smallest_reachable(ids, linked):
    lowest = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a in ids:
            for b in ids:
                if linked(a, b) and lowest[b] < lowest[a]:
                    lowest[a], changed = lowest[b], True
    return lowest


def test_components_of_a_chain_a_star_and_a_loop(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(7, 7), (200, None)]
    found = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 140)}


def test_pairs_are_missed_equally_rarely_at_every_similarity():
    assert band_count(85) == 16 and band_count(80) == 23 and band_count(100) == 1
    assert all((1 - (p / 100) ** 4) ** band_count(p) < 1 / 130_000 for p in range(50, 100))


@pytest.mark.parametrize("block_texts", [1000, 2])
def test_text_classes_equal_all_pairs(spark, monkeypatch, block_texts):
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", block_texts)
    draw = random.Random(4)
    words = [f"w{i}" for i in range(400)]
    texts = {}
    for base in range(12):
        text = [draw.choice(words) for _ in range(60)]
        for copy in range(6):
            edited = list(text)
            for _ in range(copy):
                edited[draw.randrange(60)] = draw.choice(words)
            texts[base * 10 + copy] = " ".join(edited)
    texts |= {500: None, 501: "", 502: " \n", 503: "Two words", 504: "two  WORDS", 505: "É é a", 506: "é é a"}
    sets = {}
    for i, text in texts.items():
        found = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate({65 + k: 97 + k for k in range(26)}))
        sets[i] = {tuple(found[k : k + 3]) for k in range(max(1, len(found) - 2))} if found else set()
    linked = lambda a, b: bool(sets[a]) and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])
    lowest = smallest_reachable(list(texts), linked)
    docs = spark.createDataFrame([(i, t, "clash") for i, t in texts.items()], "doc_id long, text string, kept string")
    rows = near_duplicate_classes(docs, shingle_words=3, percent=85).collect()
    assert {r[0]: tuple(r[1:]) for r in rows} == {i: (len(sets[i]), lowest[i], lowest[i] == i) for i in texts}


def test_comparisons_of_a_group_of_near_copies_grow_with_its_size(spark):
    def copies(n, apart):
        classes = spark.range(n).select(F.col("id").alias("rep"), F.lit(50).alias("n_shingles"), F.array(F.lit(7)).alias("bands"))
        memberships = near_duplicates._memberships(classes)
        linked = spark.range(apart, n).select(F.col("id").alias("node"), F.lit(apart).alias("component"))
        first = near_duplicates._first_comparisons(memberships)
        last = near_duplicates._last_comparisons(memberships, linked)
        return [frame.agg(F.coalesce(F.sum(F.size("tasks")), F.lit(0))).first()[0] for frame in (first, last)]

    assert copies(50_000, 0) == [50_000 + 2 * 49, 0]
    first, last = copies(50_000, 10)
    assert first == 50_000 + 2 * 49 and 50_000 < last <= 50_000 + 10 * 50


def test_one_row_of_each_class_stays(spark):
    text = " ".join(f"w{i}" for i in range(50))
    rows = [(2, text, 1), (1, text, 2), (1, text, 2), (3, None, 3), (4, "", 4), (None, text, 5), (5, "other words here", 6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, count int")
    kept = keep_one_of_each_class(docs)
    assert kept.columns == docs.columns
    assert sorted((r[0] for r in kept.collect()), key=str) == [1, 3, 4, 5, None]
    assert keep_one_of_each_class(docs.limit(0)).count() == 0


def test_vector_links_equal_all_pairs_over_several_shards(spark):
    draw = np.random.default_rng(6)
    centres = draw.normal(size=(20, 16))
    vectors = [centres[i % 20] + 0.035 * draw.normal(size=16) for i in range(300)]
    rows = [(i, v.tolist(), i % 2) for i, v in enumerate(vectors)]
    rows += [(400, rows[5][1], 1), (401, [2 * x for x in rows[5][1]], 1), (402, rows[5][1], None)]
    bad = [(403, None, 1), (404, [0.0] * 16, 1), (405, [float("nan")] * 16, 1), (406, [None] * 16, 1), (407, [], 1)]
    table = spark.createDataFrame(rows + bad, "vec_id long, embedding array<double>, label int")
    units = {i: (np.array(v) / np.linalg.norm(v), label) for i, v, label in rows if label is not None}
    linked = lambda a, b: units[a][1] == units[b][1] and units[a][0] @ units[b][0] >= 0.98
    expected = {i: (0, i, True) for i in range(402, 408)}
    lowest = smallest_reachable(list(units), linked)
    for i in units:
        expected[i] = (sum(linked(i, j) for j in units) - 1, lowest[i], lowest[i] == i)
    found = near_duplicate_vectors(table, shard_vectors=40).collect()
    assert {r[0]: tuple(r[1:]) for r in found} == expected
    assert near_duplicate_vectors(table.limit(0)).count() == 0
