"""Word counts, index tokens, posting lists and the corpus reader, on hand-built corpora."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from quarry.operators import text as ops
from quarry.plans import text_jobs
from quarry.sources.corpus import read_doc_files, read_text_folder, with_possible_match

# Two small files with doubled spaces, a tab, a blank line, punctuation and trailing spaces.
GOLDEN_FILES = {
    "a.txt": "the cat, the hat.\nThe  cat - sat\n",
    "b.txt": "cat\tdog don't\n\n!!! \nthe hat \n",
}
GOLDEN_WORD_COUNT = {
    "!!!": 1, "-": 1, "The": 1, "cat": 2, "cat,": 1, "dog": 1,
    "don't": 1, "hat": 1, "hat.": 1, "sat": 1, "the": 3,
}
GOLDEN_INDEX = {
    "": "a.txt->2\tb.txt->1\t",
    "The": "a.txt->1\t",
    "cat": "a.txt->2\t",
    "cat\tdog": "b.txt->1\t",
    "dont": "b.txt->1\t",
    "hat": "a.txt->1\tb.txt->1\t",
    "sat": "a.txt->1\t",
    "the": "a.txt->2\tb.txt->1\t",
}


def corpus(spark, files: dict[str, str | None], folder: str = "/docs"):
    rows = [(f"{folder}/{name}", name, body) for name, body in files.items()]
    return spark.createDataFrame(rows, "path string, file_name string, body string")


def test_golden_word_count(spark):
    counts = dict(text_jobs.word_counts(corpus(spark, GOLDEN_FILES)).collect())
    assert counts == GOLDEN_WORD_COUNT


def test_golden_inverted_index(spark):
    index = ops.format_postings(text_jobs.inverted_index(corpus(spark, GOLDEN_FILES)))
    assert dict(index.collect()) == GOLDEN_INDEX


def test_separators_are_exactly_the_five_whitespace_characters(spark):
    # vertical tab, no-break, ideographic and zero-width spaces stay inside tokens
    body = "a\u000bb c d e　f g​h\fi\rj\r\nk"
    words = [r.word for r in ops.whitespace_tokens(corpus(spark, {"x": body})).collect()]
    assert words == ["a\u000bb", "c d", "e　f", "g​h", "i", "j", "k"]


def test_lines_split_at_lf_cr_and_crlf(spark):
    files = {"mixed": "one\r\ntwo\rthree\nfour", "final_end": "x\n", "empty": "", "blank": "\n\n", "unreadable": None}
    lines = ops.document_lines(corpus(spark, files)).orderBy("path", "line_no").collect()
    got = {}
    for r in lines:
        got.setdefault(r.doc, []).append(r.line)
    assert got == {"mixed": ["one", "two", "three", "four"], "final_end": ["x"], "blank": ["", ""]}


def test_index_tokens_keep_leading_and_inner_empty_words(spark):
    files = {"f": "  a  b  \n   \n\n!?\n"}
    rows = ops.index_tokens(corpus(spark, files)).orderBy("line_no", "pos").collect()
    assert [(r.line_no, r.pos, r.word) for r in rows] == [
        (1, 1, ""), (1, 2, ""), (1, 3, "a"), (1, 4, ""), (1, 5, "b"),
        (3, 1, ""),
        (4, 1, ""),
    ]


def test_non_ascii_punctuation_stays(spark):
    files = {"f": "«bonjour», 你好，world!"}
    words = [r.word for r in ops.index_tokens(corpus(spark, files)).orderBy("pos").collect()]
    assert words == ["«bonjour»", "你好，world"]


def test_short_documents_are_counted_after_one_shuffle_of_their_text(spark):
    rows = [(f"/{i}", f"d{i % 9}", "the cat, the hat\n\n") for i in range(40)]
    rows += [("/n1", None, "cat"), ("/n2", None, "cat hat"), ("/u", "d1", None), ("/e", "e", ""), ("/t", "d2", "the " * 50)]
    files = spark.createDataFrame(rows, "path string, file_name string, body string")
    expected = sorted(map(tuple, text_jobs.index_term_frequency(files).collect()), key=str)
    for long_document in (0, 100, 10**6):  # every document is long, some are, none is
        counts = text_jobs.whole_term_frequency(files, long_document)
        assert sorted(map(tuple, counts.collect()), key=str) == expected
    plan = counts._jdf.queryExecution().executedPlan().toString()
    assert plan.count("hashpartitioning(word") == 1  # words are shuffled for long documents only


def test_postings_ordered_by_tf_then_byte_order(spark):
    files = {"b": "w w", "a": "w w", "Z": "w", "é": "w w w"}
    index = dict(text_jobs.inverted_index(corpus(spark, files)).collect())
    assert [(p.doc, p.tf) for p in index["w"]] == [("é", 3), ("a", 2), ("b", 2), ("Z", 1)]


def test_index_brings_short_documents_together_as_text(spark):
    files = corpus(spark, {"b": "w w", "a": "w", "": "", "n": None})
    index = text_jobs.inverted_index(files)
    plan = index._jdf.queryExecution().executedPlan().toString()
    assert "REPARTITION_BY_NUM" in plan
    assert [(r.word, [tuple(p) for p in r.postings]) for r in index.collect()] == [("w", [("b", 2), ("a", 1)])]


def test_postings_are_gathered_with_one_count_each(spark):
    tf = spark.createDataFrame([("w", "a", 1), ("w", None, 1), ("w", "b", 3), (None, "a", 2)], "word string, doc string, tf bigint")
    index = ops.collect_postings(tf)
    assert index.schema["postings"].dataType.simpleString() == "array<struct<doc:string,tf:bigint>>"
    assert {r.word: [tuple(p) for p in r.postings] for r in index.collect()} == {
        "w": [("b", 3), (None, 1), ("a", 1)], None: [("a", 2)],
    }
    gathered = index._jdf.queryExecution().optimizedPlan().toString().split("collect_list(")[1].split(", 0, 0)")[0]
    assert gathered.count("tf#") == 1


def test_search_postings_counts_repeated_query_words_once(spark):
    tf = text_jobs.index_term_frequency(corpus(spark, GOLDEN_FILES))
    rows = ops.search_postings(tf, ["the", "the", "nothing", ""]).orderBy("word", "pos").collect()
    assert [(r.word, r.doc, r.tf, r.pos) for r in rows] == [
        ("", "a.txt", 2, 1), ("", "b.txt", 1, 2), ("the", "a.txt", 2, 1), ("the", "b.txt", 1, 2),
    ]


def test_laws_counts_sum_to_tokens_and_postings_to_tf(spark):
    files = corpus(spark, GOLDEN_FILES)
    n_tokens = ops.whitespace_tokens(files).count()
    assert text_jobs.word_counts(files).agg(F.sum("n")).first()[0] == n_tokens
    tf = text_jobs.index_term_frequency(files)
    assert tf.agg(F.sum("tf")).first()[0] == ops.index_tokens(files).count()


def test_result_does_not_depend_on_partitioning(spark):
    files = corpus(spark, GOLDEN_FILES)
    one = sorted(text_jobs.word_counts(files.coalesce(1)).collect())
    many = sorted(text_jobs.word_counts(files.repartition(7)).collect())
    assert one == many


@pytest.mark.parametrize("n_files", [1, 12])
def test_reader_reads_a_repeated_path_once(spark, scratch, n_files):
    # one scan partition takes the hash-spread route; many take the broadcast route
    listing = corpus(spark, {"a.txt": "x y", "b.txt": "y", "c.txt": None}).unionByName(
        corpus(spark, {"a.txt": "x y"})
    )
    listing = listing.withColumn("n_bytes", F.length("body").cast("bigint"))
    listing.repartition(n_files).write.parquet(f"{scratch}/doc_files.parquet")
    files = read_doc_files(spark, f"{scratch}/doc_files.parquet")
    assert sorted(r.path for r in files.collect()) == ["/docs/a.txt", "/docs/b.txt", "/docs/c.txt"]
    assert dict(text_jobs.word_counts(files).collect()) == {"x": 1, "y": 2}


def test_duplicate_base_names(spark):
    listing = corpus(spark, {"notes.txt": "a"}, "/one").unionByName(
        corpus(spark, {"notes.txt": None}, "/two")
    ).unionByName(corpus(spark, {"notes.txt": None}, "/two")).unionByName(corpus(spark, {"solo": "b"}))
    assert [tuple(r) for r in ops.repeated_base_names(listing).collect()] == [("notes.txt", 2, 1)]


def test_text_folder_reader_decodes_names(spark, scratch):
    names = ["a+b 1%.txt", "заметки.md"]
    for name in names:
        with open(os.path.join(scratch, name), "w", encoding="utf-8") as fh:
            fh.write("hello world\n")
    files = read_text_folder(spark, scratch)
    assert sorted(r.file_name for r in files.collect()) == sorted(names)


def test_word_count_job_publishes_sorted_lines(spark, scratch):
    out = f"{scratch}/wc"
    text_jobs.word_count_job(corpus(spark, GOLDEN_FILES), out)
    lines = []
    for part in sorted(glob.glob(f"{out}/part-*")):
        with open(part, encoding="utf-8") as fh:
            lines += fh.read().splitlines()
    keys = [line.split("\t")[0] for line in lines]
    assert keys == sorted(keys, key=lambda k: k.encode("utf-8"))
    assert dict((k, int(v)) for k, v in (line.split("\t") for line in lines)) == GOLDEN_WORD_COUNT


def test_inverted_index_job_publishes_tab_terminated_postings(spark, scratch):
    out = f"{scratch}/idx"
    text_jobs.inverted_index_job(corpus(spark, GOLDEN_FILES), out)
    text = "".join(open(p, encoding="utf-8").read() for p in sorted(glob.glob(f"{out}/part-*")))
    assert "hat\ta.txt->1\tb.txt->1\t\n" in text
    assert text.startswith("\ta.txt->2\tb.txt->1\t\n")


def test_chunked_postings_join_to_the_whole_list(spark, scratch):
    tf = [("w", f"d{i:02}", 1 + i % 3) for i in range(25)] + [("", "d00", 2), ("x", "d01", 1)]
    frame = spark.createDataFrame(tf, "word string, doc string, tf bigint").repartition(4)
    whole = {r.word: [tuple(p) for p in r.postings] for r in ops.collect_postings(frame).collect()}
    joined: dict[str, list] = {}
    for r in ops.postings_chunks(frame, 4).orderBy("word", "chunk_no").collect():
        assert r.chunk_no == len(joined.get(r.word, [])) // 4 + 1 and 1 <= len(r.postings) <= 4
        joined.setdefault(r.word, []).extend(tuple(p) for p in r.postings)
    assert joined == whole


def test_bodies_of_files_listed_once_are_not_shuffled(spark, scratch):
    files = [(f"/docs/{i}", f"{i % 7}.txt", f"text {i}") for i in range(300)]
    listing = spark.createDataFrame(files + files[:90] + files[:30], "path string, file_name string, body string")
    listing.repartition(5).write.parquet(scratch + "/listing")
    for limit in (1000, 0):  # copies broadcast by their positions, or told apart by a bitmap
        read = read_doc_files(spark, scratch + "/listing", max_broadcast_copies=limit)
        assert sorted(map(tuple, read.collect())) == sorted(files)
    marked = with_possible_match(listing, spark.createDataFrame(files[:90], "path string, x string, y string"), "path", bits=1 << 20)
    possible = {r.path for r in marked.where("possible_match").collect()}
    assert {f[0] for f in files[:90]} <= possible and len(possible) < 100
