"""Encoding, token counts and packing against the tokenizer libraries and plain searches."""

import math
import os
import random
import zlib
from collections import Counter
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tiktoken
from tokenizers import Tokenizer

from quarry.llm import byte_bpe, packing, token_counts, word_tokenizer

FOLDER = os.environ["TOKENIZER_DIR"]
RANKS, WORDS, PIECES = (
    os.path.join(FOLDER, name) for name in ("byte_bpe_50k.tiktoken", "word_bpe_49k.json", "piece_bpe_32k.model")
)
TEXTS = [
    (1, "It's a  small\n\ntest, isn't it? 1234"), (2, None), (3, ""), (4, " \t "), (5, "naïve café ΌΣΟΣ é"),
    (6, "long " * 5000), (6, "long " * 5000), (None, "no id"), (8, "日本語  　x\x1cy"), (9, "x" * 3000),
]
SCHEMA = "doc_id long, text string, length int, piece string"


def table(spark, rows=TEXTS):
    return spark.createDataFrame([(i, t, 7, "clash") for i, t in rows], SCHEMA)


@pytest.fixture(scope="module")
def library():
    ranks = byte_bpe.read_ranks(RANKS)
    return tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_byte_bpe_equals_the_library_on_random_texts(library):
    encoder, draw = byte_bpe.byte_bpe(RANKS), random.Random(2)
    letters = "ab etioné\n\t.,-=0123日🎉\xa0 \x1f\x00'sT"
    for _ in range(5000):
        text = "".join(draw.choice(letters) for _ in range(draw.randint(0, 40)))
        ids = np.frombuffer(encoder.encode(text), "<u4").tolist()
        assert ids == library.encode_ordinary(text)
        assert encoder.decode(encoder.encode(text)).decode() == "".join(encoder.decode_stream(ids)) == text


def test_a_token_is_given_out_before_its_text_ends():
    tokens = byte_bpe.Transducer(byte_bpe.read_ranks(RANKS)).tokens(b" statement" + b"z" * 50)
    assert next(tokens) == b" statement"


def test_long_pieces_equal_the_library(library):
    encoder, draw = byte_bpe.byte_bpe(RANKS), random.Random(3)
    for letters in ("ab", "etaoinshr", "=-*", "aé日") * 100:
        text = "".join(draw.choice(letters) for _ in range(draw.randint(30, 300)))
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == library.encode_ordinary(text)


def test_new_words_need_few_new_states():
    transducer, draw = byte_bpe.Transducer(byte_bpe.read_ranks(RANKS)), random.Random(4)
    words = {"".join(draw.choices("abcde", k=12)).encode() for _ in range(2000)}
    assert all(b"".join(transducer.tokens(word)) == word for word in words)
    assert len(transducer._states) < len(words) / 2


def test_encode_texts_keeps_every_row(spark, library):
    rows = byte_bpe.encode_texts(table(spark), RANKS).collect()
    expected = [(i, library.encode_ordinary(t or "")) for i, t in TEXTS]
    assert sorted(((r[0], np.frombuffer(r[1], "<u4").tolist()) for r in rows), key=str) == sorted(expected, key=str)
    assert byte_bpe.encode_texts(table(spark, []), RANKS).count() == 0


def test_packed_pieces_equal_the_tokenizer_and_fill_sequences(spark):
    rows = packing.pack_documents(table(spark), WORDS, capacity=64).collect()
    tokenizer = Tokenizer.from_file(WORDS)
    expected = []
    for doc_id, text in TEXTS:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for piece, start in enumerate(range(0, len(ids), 64)):
            cut = np.array(ids[start : start + 64], "<u4")
            expected.append((doc_id, piece, start, len(cut), zlib.crc32(cut.tobytes())))
    assert sorted((tuple(r[:5]) for r in rows), key=str) == sorted(expected, key=str)
    placed = sorted((r.sequence_id, r.offset, r.length) for r in rows)
    for _, sequence in groupby(placed, lambda r: r[0]):
        end = 0
        for _, offset, length in sequence:
            assert offset == end
            end += length
        assert end <= 64
    assert len({r[0] for r in placed}) <= sum(r[2] for r in placed) / 64 + 2
    assert packing.pack_documents(table(spark, []), WORDS).count() == 0


def test_word_ids_equal_the_library_for_any_cut_of_a_batch(monkeypatch):
    tokenizer, draw = Tokenizer.from_file(WORDS), random.Random(5)
    letters = "abT 's,.-1²éß日🎉Σσİ\u0301\n\t\x0b\x1c\x85\xa0\u2028"
    texts = ["".join(draw.choices(letters, k=draw.randint(0, 60))) for _ in range(2000)] + [None, "", "x" * 500]
    expected = [tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts]
    monkeypatch.setattr(word_tokenizer, "REMEMBERED_PIECES", 50)
    for size in (1, 300, 1 << 25):
        monkeypatch.setattr(word_tokenizer, "TEXT_BYTES", size)
        found = word_tokenizer.PieceIds(WORDS).of_texts(pa.array(["before", *texts])[1:])
        assert [np.frombuffer(ids, "<u4").tolist() for ids in found] == expected
    assert list(word_tokenizer.PieceIds(WORDS).of_texts(pa.array([], pa.string()))) == []


def test_a_piece_is_encoded_once_however_many_words_hold_it():
    class Counted:
        def __init__(self, model):
            self.model, self.calls = model, Counter()

        def tokenize(self, piece):
            self.calls[piece] += 1
            return self.model.tokenize(piece)

    known = word_tokenizer.PieceIds(WORDS)
    known._model = Counted(known._model)
    numbers = " ".join(map(str, range(210_000)))
    first, second = known.of_texts(pa.array([numbers, numbers]))
    assert first == second and len(first) == 4 * len(numbers.replace(" ", ""))
    assert known._model.calls == dict.fromkeys("0123456789", 1)


def test_best_fit_leaves_no_two_bins_that_would_fit_together():
    lengths = np.random.default_rng(0).integers(1, 101, 3000)
    filled = np.bincount(packing.best_fit(lengths, 100), lengths)
    assert filled.max() <= 100 and sum(filled <= 50) <= 1
    assert len(filled) <= 1.05 * lengths.sum() / 100 + 1


def test_token_counts_equal_a_search_of_every_segmentation(spark):
    texts = [(1, "the  then\nthe"), (2, None), (3, "")]
    scores = token_counts.estimated_scores(table(spark, texts).select("text"), PIECES)
    unknown = min(scores.values()) - token_counts.UNKNOWN_PENALTY

    def best(text):
        if not text:
            return 0.0, 0
        options = []
        for n in range(1, len(text) + 1):
            if text[:n] in scores:
                value, tokens = best(text[n:])
                options.append((-(scores[text[:n]] + value), tokens + 1))
        value, tokens = best(text[1:])
        options.append((-(unknown + value), tokens + len(text[0].encode())))
        low = min(options)[0]
        return -low, min(t for v, t in options if v - low < 1e-9)

    words = ["the", "then", "thenx", "statement", "été", "🎉a", "a"]
    counts = token_counts.TokenCounts(scores)
    counts.add(words)
    assert dict(counts) == {word: best("▁" + word)[1] for word in words}
    rows = token_counts.count_tokens(table(spark, texts), PIECES).collect()
    each = 2 * counts["the"] + counts["then"]
    assert sorted(map(tuple, rows)) == [(1, 3, each), (2, 0, 0), (3, 0, 0)]


def test_piece_scores_are_their_shares_of_all_texts(spark):
    model = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    uses = Counter(piece for _, text in TEXTS for piece in model.encode(" ".join((text or "").split())))
    frame = table(spark).select("text")
    assert dict(map(tuple, token_counts.piece_uses(frame, PIECES).collect())) == uses
    scores = token_counts.estimated_scores(frame, PIECES)
    assert sum(map(math.exp, scores.values())) == pytest.approx(1)
    long, test = (model.piece_to_id(piece) for piece in ("▁long", "▁test"))
    assert scores["▁long"] - scores["▁test"] == pytest.approx(math.log((uses[long] + 1) / (uses[test] + 1)))


def test_token_counts_of_an_empty_table_and_of_long_words(spark):
    assert token_counts.count_tokens(table(spark).limit(0), PIECES).count() == 0
    rows = token_counts.count_tokens(table(spark, [(1, "ab" * 100_000), (1, "ab" * 100_000)]), PIECES).collect()
    assert rows[0] == rows[1] and rows[0].n_words == 1 and rows[0].n_tokens >= 10_000


def test_documents_that_share_no_sequence_stay_in_several_tasks(spark):
    texts = [(i, "word " * 39, None) for i in range(120)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, x int").repartition(12)
    rows = packing.pack_documents(docs, WORDS, capacity=64, window=30).collect()
    assert sorted(r.doc_id for r in rows) == list(range(120)) and len({r.sequence_id for r in rows}) == 120
    assert len({r.sequence_id >> 33 for r in rows}) > 1
