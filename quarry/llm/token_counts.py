"""Token counts under a unigram vocabulary, scoring shared beginnings of words once.

How probable each piece is comes from the corpus itself: all its words are cut by the vocabulary's own
merges once, and a piece's share of all pieces found is its probability.

The best segmentation of a word is found from left to right, so words with the same beginning
share its scores. The distinct words of a batch are walked in sorted order, which is a depth-first
walk of their trie: the scores of the current path lie on a stack, only nodes that the previous
word did not have are computed, and the count at a word's last node is stored for every later use.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Distinct words remembered by one task before it starts afresh, and their characters at most;
#: longer ones are scored each time.
REMEMBERED_WORDS, REMEMBERED_LENGTH = 1_000_000, 64
WORD_START = "▁"
#: How much worse than the worst piece a character outside the vocabulary scores.
UNKNOWN_PENALTY = 10.0


@lru_cache(maxsize=2)
def _model(model_file: str):
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_file=model_file)


def piece_uses(texts: DataFrame, model_file: str) -> DataFrame:
    """``piece_id, uses``: how often the vocabulary's merges yield each piece in a one-column table."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _model(model_file)
        uses = np.zeros(model.get_piece_size(), np.int64)
        for batch in batches:
            words = Counter()
            for text in batch.column(0):
                words.update((text.as_py() or "").split())
            pieces = model.encode(list(words))
            times = np.repeat(np.fromiter(words.values(), np.int64), [len(each) for each in pieces])
            np.add.at(uses, np.fromiter(chain.from_iterable(pieces), np.int64), times)
        found = np.flatnonzero(uses)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(uses[found])], ["piece_id", "uses"])

    uses = texts.mapInArrow(counted, "piece_id long, uses long")
    return uses.groupBy("piece_id").agg(F.sum("uses").alias("uses"))


def estimated_scores(texts: DataFrame, model_file: str) -> dict[str, float]:
    """piece -> log probability in a one-column table.

    Every piece counts once more than it was found, so that none is impossible. The driver gets one
    number for each piece of the vocabulary.
    """
    model = _model(model_file)
    found = dict(map(tuple, piece_uses(texts, model_file).collect()))
    uses = {
        model.id_to_piece(i): found.get(i, 0) + 1
        for i in range(model.get_piece_size())
        if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))
    }
    total = math.log(sum(uses.values()))
    return {piece: math.log(n) - total for piece, n in uses.items()}


class TokenCounts(dict):
    """word -> tokens of its best segmentation."""

    def __init__(self, scores: dict[str, float]):
        super().__init__()
        self._scores = scores
        self._longest = max(map(len, scores), default=1)
        self._unknown = min(scores.values(), default=0.0) - UNKNOWN_PENALTY

    def add(self, words: Iterable[str]) -> None:
        """Score words in trie order.

        Of equally good segmentations the one with fewer tokens counts. A character that no piece
        covers takes one token per UTF-8 byte.
        """
        path, best, tokens = "", [0.0], [0]
        get, longest = self._scores.get, self._longest
        for word in sorted(words):
            marked = WORD_START + word
            shared = 0
            for a, b in zip(path, marked):
                if a != b:
                    break
                shared += 1
            del best[shared + 1 :], tokens[shared + 1 :]
            for end in range(shared + 1, len(marked) + 1):
                last = marked[end - 1]
                top = best[end - 1] + self._unknown
                count = tokens[end - 1] + len(last.encode())
                for start in range(max(0, end - longest), end):
                    score = get(marked[start:end])
                    if score is not None:
                        score += best[start]
                        if score > top or (score == top and tokens[start] + 1 < count):
                            top, count = score, tokens[start] + 1
                best.append(top)
                tokens.append(count)
            path = marked
            self[word] = tokens[-1]


def count_tokens(
    docs: DataFrame, model_file: str, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """``doc_id, n_words, n_tokens`` of every text, cut into words at white space.

    Pieces come from the vocabulary file, their probabilities from all of these texts. Null and
    empty texts have no words and no tokens. Rows are kept as they are, repeated ones and null ids
    included; other columns are ignored.
    """
    text = F.col(text_column).cast("string")
    scores = estimated_scores(docs.select(text), model_file)

    @F.arrow_udf("n_words long, n_tokens long")
    def counted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counts = TokenCounts(scores)
        for texts in batches:
            words = [(text.as_py() or "").split() for text in texts]
            if len(counts) > REMEMBERED_WORDS:
                counts.clear()
            new = set().union(*words).difference(counts)
            counts.add(new)
            tokens = [sum(map(counts.__getitem__, each)) for each in words]
            for word in new:
                if len(word) > REMEMBERED_LENGTH:
                    del counts[word]
            columns = [pa.array([len(each) for each in words], pa.int64()), pa.array(tokens, pa.int64())]
            yield pa.StructArray.from_arrays(columns, ["n_words", "n_tokens"])

    return docs.select(F.col(id_column).alias("doc_id"), counted(text).alias("counts")).select(
        "doc_id", "counts.*"
    )
