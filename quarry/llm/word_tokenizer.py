"""Token ids of whole texts, encoded once per distinct word.

Words of a corpus repeat, and so do their pieces: texts are cut into words a batch at a time, each
distinct word of the batch is put together from the ids of its pieces, and each worker remembers
the pieces. Words are cut at ASCII white space only: the tokenizers this serves drop white space
and never join characters across it, so the result equals encoding the whole text at once.
"""

from __future__ import annotations

import os
import struct
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

#: Distinct pieces remembered by one worker before it starts afresh (about 80 MB), and their characters
#: at most; longer ones are encoded each time.
REMEMBERED_PIECES, REMEMBERED_LENGTH = 400_000, 64
#: Bytes of text whose words are held at once; a longer text is held whole.
TEXT_BYTES = 1 << 22

#: The split pattern of the vocabulary, applied to lower-case text; letters are tried first, as most
#: pieces are words.
PIECES = regex.compile(r"\p{L}+|\p{N}|'(?:s|t|re|ve|m|ll|d)|[^\s\p{L}\p{N}]+")


def _byte_letters() -> dict[int, int]:
    """Byte value -> the printable character that stands for it in byte-level vocabularies."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return dict(zip(printable, printable)) | {b: 256 + i for i, b in enumerate(others)}


class PieceIds(dict):
    """piece -> its ids as little-endian unsigned 32-bit bytes, encoded when first asked for."""

    def __init__(self, tokenizer_file: str):
        super().__init__()
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        self._tokenizer.encode_special_tokens = True
        self._model = self._tokenizer.model
        self._letters = _byte_letters()

    def __missing__(self, piece: str) -> bytes:
        letters = piece.encode().decode("latin-1").translate(self._letters)
        ids = _packed([t.id for t in self._model.tokenize(letters)])
        if len(piece) <= REMEMBERED_LENGTH:
            if len(self) >= REMEMBERED_PIECES:
                self.clear()
            self[piece] = ids
        return ids

    def of_word(self, word: str) -> bytes:
        """The ids of a text without white space."""
        if "Σ" in word or not unicodedata.is_normalized("NFC", word):
            # Lower-casing and composing these depends on the library's own rules.
            return _packed(self._tokenizer.encode(word, add_special_tokens=False).ids)
        lower = word.lower()
        return self[lower] if lower.isalpha() else b"".join([self[p] for p in PIECES.findall(lower)])

    def of_texts(self, texts: pa.Array) -> Iterator[bytes]:
        """The ids of every text, in order; a null is an empty text."""
        part = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy()) // TEXT_BYTES
        starts = np.flatnonzero(np.diff(part, prepend=-1)).tolist()
        for start, end in zip(starts, [*starts[1:], len(texts)]):
            words = pc.ascii_split_whitespace(pc.fill_null(texts[start:end], ""))
            coded = words.flatten().dictionary_encode()
            distinct = coded.dictionary.to_numpy(zero_copy_only=False)
            placed = pa.array(map(self.of_word, distinct), pa.large_binary()).take(coded.indices)
            sizes = np.append(0, np.cumsum(pc.binary_length(placed).to_numpy()))
            ends = sizes[np.append(0, np.cumsum(pc.list_value_length(words).to_numpy()))].tolist()
            ids = memoryview(placed.buffers()[2] or b"")
            yield from (bytes(ids[a:b]) for a, b in zip(ends, ends[1:]))


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


@lru_cache(maxsize=2)
def piece_ids(tokenizer_file: str) -> PieceIds:
    """This worker's pieces of a tokenizer file."""
    return PieceIds(tokenizer_file)
