"""Search operators on hand-built corpora and against plain Python computations."""

from __future__ import annotations

import random

from quarry.operators import search
from quarry.operators.text import index_tokens
from quarry.plans import search_jobs

from .test_text import corpus


def test_phrases_cross_line_ends_and_overlap(spark):
    files = {"a": "x the\r\n\n  cat, the cat the cat\n", "b": "the\tcat", "c": None, "d": "", "e": "cat the"}
    found = search.phrase_search(corpus(spark, files), ["the cat", "the cat the", "THE", "cat!", "  "])
    assert {(r.phrase, r.doc, r.hits, r.first_line) for r in found.collect()} == {
        ("the cat", "a", 3, 1), ("the cat the", "a", 2, 1), ("cat!", "a", 3, 3), ("cat!", "e", 1, 1)
    }
    assert search.phrase_search(corpus(spark, files), ["..."]).count() == 0


def test_ranked_search_prefers_rare_words_and_short_documents(spark):
    files = {"long": "cat " + "dog " * 30, "short": "cat dog", "other": "dog", "third": "dog"}
    found = search.ranked_search(corpus(spark, files), ["cat dog", "dog cat", "?"], k=3).collect()
    order = [r.doc for r in sorted(found, key=lambda r: r.pos) if r.query == "cat dog"]
    assert order == ["short", "long", "other"]
    assert {(r.doc, r.score, r.pos) for r in found if r.query == "dog cat"} == {(r.doc, r.score, r.pos) for r in found if r.query == "cat dog"}


def test_default_queries_find_something(spark, sf001):
    for search_from in (search_jobs.ranked_search_from, search_jobs.phrase_search_from):
        assert search_from(spark, sf001).count() > 50


def _one_change(word: str, letters: str) -> set[str]:
    cut = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    removed = {a + b[1:] for a, b in cut if b}
    replaced = {a + c + b[1:] for a, b in cut if b for c in letters}
    added = {a + c + b for a, b in cut for c in letters}
    turned = {a + b[1] + b[0] + b[2:] for a, b in cut if len(b) > 1}
    return (removed | replaced | added | turned) - {word}


def test_misspellings_match_a_plain_search(spark):
    random.seed(5)
    letters = "ab\u00e9"
    counts = {}
    for _ in range(400):
        word = "".join(random.choices(letters, k=random.choice([3, 4, 4, 5, 5, 6])))
        counts[word] = random.choice([1, 1, 2, 9, 10, 30])
    text = " ".join(w.upper() if i % 2 else w for w, n in counts.items() for i in range(n)) + " word1 na\u00efve"
    got = {tuple(r) for r in search.misspelt_words(index_tokens(corpus(spark, {"a": text}))).collect()}
    want = set()
    for word, n in counts.items():
        near = [(-counts[w], w.encode(), w) for w in _one_change(word, letters) if len(w) > 3 and w in counts]
        if len(word) > 3 and near and -min(near)[0] >= 10 * n:
            want.add((word, n, min(near)[2], -min(near)[0]))
    assert got == want and len(got) > 20
