"""Byte-level BPE encoding by a lazily built transducer, and streaming decoding.

The encoding of a prefix is that of a shorter prefix and one more token, and only one of the tokens
that the prefix ends in may follow there. A transducer state is the longest beginning of a token that
the bytes read so far end in; a step yields the tokens that end with the new byte. The next token can
start only where such a beginning starts; whatever the encodings up to those places share is final
and is given out. Steps, and which token may follow which, are worked out when a text first needs
them and are then remembered, so the merges compile into as much of the automaton as the corpus uses.
"""

from __future__ import annotations

import base64
import codecs
import hashlib
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How texts are cut before encoding; each match is encoded on its own.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

#: The same for texts of ASCII characters and accented Latin letters only, several times faster.
_LETTERS, _SPACES = "A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\u024f", r" \t-\r"
LATIN_SPLIT_PATTERN = (
    rf" ?[{_LETTERS}]+|'s|'t|'re|'ve|'m|'ll|'d| ?[0-9]+| ?[^{_LETTERS}0-9{_SPACES}]+"
    rf"|[{_SPACES}]+(?![^{_SPACES}])|[{_SPACES}]+"
)
NOT_LATIN = re.compile(rf"[^\x00-\x7f{_LETTERS}]")

#: Steps, pairs of tokens and pieces one worker remembers before it starts afresh (about 150 MB in
#: all), and the characters of a piece at most; longer ones are encoded each time.
REMEMBERED_STEPS, REMEMBERED_PAIRS = 200_000, 400_000
REMEMBERED_PIECES, REMEMBERED_LENGTH = 500_000, 64

#: Bytes after which final tokens are given out.
STRETCH = 32


def read_ranks(path: str) -> dict[bytes, int]:
    """token -> rank from a file of ``base64 rank`` lines."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Transducer(dict):
    """Encodes pieces of text with the merges that a rank table implies.

    As a mapping: two tokens -> whether they stay apart when their bytes are encoded together.
    """

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.ranks = ranks
        self._beginnings = {t[:n] for t in ranks for n in range(1, len(t))}
        self._made_of: dict[bytes, tuple[bytes, bytes]] = {}
        self._forget()

    def _forget(self) -> None:
        self.clear()
        self._states, self._numbers = [b""], {b"": 0}
        # By 256 * state + byte: 256 * next state, the tokens of several bytes that end here, and the byte.
        self._steps: dict[int, tuple[int, tuple[bytes, ...], bytes]] = {}

    def _halves(self, token: bytes) -> tuple[bytes, bytes]:
        """The two tokens whose merge makes ``token``."""
        known = self._made_of.get(token)
        if known is None:
            parts = [token[i : i + 1] for i in range(len(token))]
            while len(parts) > 2:
                joined = [self.ranks.get(a + b, len(self.ranks)) for a, b in zip(parts, parts[1:])]
                at = joined.index(min(joined))
                parts[at : at + 2] = [parts[at] + parts[at + 1]]
            known = self._made_of[token] = parts[0], parts[1]
        return known

    def __missing__(self, pair: tuple[bytes, bytes]) -> bool:
        self[pair] = apart = not pair[0] or self._stay_apart(*pair)
        return apart

    def _stay_apart(self, left: bytes, right: bytes) -> bool:
        """Whether the two tokens stay apart when their bytes are encoded together.

        Undoes the merges next to the border, latest first. The tokens would have grown together
        if, at some point, joining across the border came before the merge undone last. Of equal
        merges the leftmost comes first, so on the right side a tie counts as before.
        """
        ranks = self.ranks
        undone = len(ranks)
        while True:
            if ranks.get(left + right, undone) < undone:
                return False
            if len(left) > 1 and (len(right) == 1 or ranks[left] > ranks[right]):
                undone = ranks[left]
                left = self._halves(left)[1]
            elif len(right) > 1:
                undone = ranks[right] + 1
                right = self._halves(right)[0]
            else:
                return True

    def _step(self, key: int) -> tuple[int, tuple[bytes, ...], bytes]:
        byte = bytes((key & 255,))
        read = self._states[key >> 8] + byte
        ends = [read[at:] for at in range(len(read))]
        reached = next((end for end in ends if end in self._beginnings), b"")
        number = self._numbers.setdefault(reached, len(self._states))
        if number == len(self._states):
            self._states.append(reached)
        step = self._steps[key] = number << 8, tuple(end for end in ends[:-1] if end in self.ranks), byte
        return step

    def _settled(self, state: int, last: list[bytes]) -> int:
        """The last place up to which the encodings at all places where a token may start agree."""
        read, end = self._states[state >> 8], len(last) - 1
        places = {end} | {end - n for n in range(1, len(read) + 1) if read[-n:] in self._beginnings}
        while len(places) > 1:
            latest = max(places)
            places.remove(latest)
            places.add(latest - len(last[latest]))
        return places.pop()

    def tokens(self, piece: bytes) -> Iterator[bytes]:
        """The tokens of one piece, given out soon after no later byte can change them."""
        if len(self._steps) > REMEMBERED_STEPS or len(self) > REMEMBERED_PAIRS:
            self._forget()
        state, known = 0, self._steps
        # The last token of the encoding up to each place since the tokens given out.
        last = [b""]
        for start in range(0, len(piece), STRETCH):
            if start:
                settled = self._settled(state, last)
                yield from _chain(last, settled)
                del last[:settled]
            for byte in piece[start : start + STRETCH]:
                state, longer, token = known.get(state | byte) or self._step(state | byte)
                for each in longer:
                    if self[last[-len(each)], each]:
                        token = each
                        break
                last.append(token)
        yield from _chain(last, len(last) - 1)


def _chain(last: list[bytes], end: int) -> list[bytes]:
    """The tokens up to the place ``end``, found from the last one backwards."""
    tokens = []
    while end:
        tokens.append(last[end])
        end -= len(last[end])
    tokens.reverse()
    return tokens


class ByteBpe(dict):
    """piece -> its ids as little-endian unsigned 32-bit bytes, encoded when first asked for."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self._transducer = Transducer(ranks)
        self._split = regex.compile(SPLIT_PATTERN).findall
        self._split_latin = re.compile(LATIN_SPLIT_PATTERN).findall
        self._bytes = {rank: token for token, rank in ranks.items()}
        self._ids = {token: rank.to_bytes(4, "little") for token, rank in ranks.items()}
        # All tokens in one array, by rank: where each starts and how long it is.
        in_order = [self._bytes.get(rank, b"") for rank in range(max(self._bytes) + 1)]
        self._all_bytes = np.frombuffer(b"".join(in_order), np.uint8)
        self._lengths = np.array([len(token) for token in in_order])
        self._starts = np.cumsum(self._lengths) - self._lengths

    def __missing__(self, piece: str) -> bytes:
        found = b"".join(map(self._ids.__getitem__, self._transducer.tokens(piece.encode())))
        if len(piece) <= REMEMBERED_LENGTH:
            self[piece] = found
        return found

    def encode(self, text: str) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit bytes."""
        if len(self) > REMEMBERED_PIECES:
            self.clear()
        split = self._split if NOT_LATIN.search(text) else self._split_latin
        return b"".join(map(self.__getitem__, split(text)))

    def decode(self, ids: bytes) -> bytes:
        """The bytes that encoded ids stand for."""
        tokens = np.frombuffer(ids, "<u4")
        lengths = self._lengths[tokens]
        shifts = self._starts[tokens] - (np.cumsum(lengths) - lengths)
        return self._all_bytes[np.repeat(shifts, lengths) + np.arange(lengths.sum())].tobytes()

    def decode_stream(self, ids: Iterable[int]) -> Iterator[str]:
        """Text as ids arrive: a character is given out once its last byte is there.

        Bytes that are not UTF-8 become U+FFFD.
        """
        characters = codecs.getincrementaldecoder("utf-8")("replace")
        for token in ids:
            if text := characters.decode(self._bytes[token]):
                yield text
        if text := characters.decode(b"", final=True):
            yield text


@lru_cache(maxsize=2)
def byte_bpe(ranks_file: str) -> ByteBpe:
    """This worker's encoder for a rank file."""
    return ByteBpe(read_ranks(ranks_file))


def encode_texts(
    docs: DataFrame, ranks_file: str, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """``doc_id, ids``: every text's token ids, as little-endian unsigned 32-bit bytes.

    Null and empty texts have no ids. Rows are kept as they are, repeated ones and null document
    ids included; other columns are ignored.
    """

    @F.arrow_udf("binary")
    def encoded(texts: pa.Array) -> pa.Array:
        encode = byte_bpe(ranks_file).encode
        return pa.array([encode(text.as_py() or "") for text in texts], pa.binary())

    return docs.select(
        F.col(id_column).alias("doc_id"), encoded(F.col(text_column).cast("string")).alias("ids")
    )


def round_trip_digests(encoded: DataFrame, ranks_file: str) -> DataFrame:
    """``doc_id, n_tokens, ids_sha256, decoded_sha256`` of encoded texts, decoding them again."""

    @F.arrow_udf("string")
    def decoded_sha256(ids: pa.Array) -> pa.Array:
        decode = byte_bpe(ranks_file).decode
        return pa.array([hashlib.sha256(decode(each.as_py())).hexdigest() for each in ids])

    return encoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        decoded_sha256("ids").alias("decoded_sha256"),
    )
