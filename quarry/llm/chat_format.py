"""Chat turns in one text format with a loss mask, assembled column by column.

A turn becomes ``<|im_start|>role LF text<|im_end|> LF``. A ``<`` and ``|`` inside a role or text
get one more backslash between them, so control strings there lose their meaning and can be
restored exactly. Turns are formatted independently of each other; a conversation is its turns in
order, one after the other.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

START, END = "<|im_start|>", "<|im_end|>\n"
LOSS_ROLE = "assistant"
#: Bytes of output assembled at once.
SLICE = 8 << 20

FORMATTED = StructType(
    [
        StructField("formatted", StringType()),
        StructField("loss_start", LongType()),
        StructField("loss_end", LongType()),
    ]
)
FORMATTED_ARROW = pa.struct(
    [("formatted", pa.string()), ("loss_start", pa.int64()), ("loss_end", pa.int64())]
)


def escape(texts: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(texts, r"<(\\*)\|", r"<\\\1|")


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def _header(role: str) -> bytes:
    one_line = role.replace("\\", "\\\\").replace("\n", "\\n")
    return f"{START}{escape(pa.array([one_line]))[0]}\n".encode()


def _role(header: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(header))


def _copy(out: np.ndarray, to: np.ndarray, source: np.ndarray, start: np.ndarray, size: np.ndarray) -> None:
    """Copy ``size`` bytes from each ``start`` in ``source`` to each place ``to`` of ``out``."""
    within = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
    out[np.repeat(to, size) + within] = source[np.repeat(start, size) + within]


def _assembled(roles: pa.Array, texts: pa.Array) -> pa.StructArray:
    """Format some turns: all lengths first, then every part copied to its place in one buffer."""
    texts = escape(texts.fill_null("")).cast(pa.large_binary())
    roles = roles.fill_null("").dictionary_encode()
    names = roles.dictionary.to_pylist()
    which = roles.indices.to_numpy()
    headers = [_header(name) for name in names]
    header_sizes = np.array([len(h) for h in headers], np.int64)
    header_starts = np.cumsum(header_sizes) - header_sizes
    text_starts = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset :][: len(texts) + 1]
    text_sizes = np.diff(text_starts)
    before = header_sizes[which]
    sizes = before + text_sizes + len(END)
    ends = np.concatenate([[0], np.cumsum(sizes)])
    out = np.empty(ends[-1], np.uint8)
    _copy(out, ends[:-1], np.frombuffer(b"".join(headers), np.uint8), header_starts[which], before)
    if texts.buffers()[2] is not None and text_sizes.any():
        source = np.frombuffer(texts.buffers()[2], np.uint8)
        _copy(out, ends[:-1] + before, source, text_starts[:-1], text_sizes)
    closing = np.frombuffer(END.encode(), np.uint8)
    out[(ends[1:, None] - len(END)) + np.arange(len(END))] = closing
    formatted = pa.Array.from_buffers(
        pa.string(), len(texts), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(out)]
    )
    learned = np.array([name == LOSS_ROLE for name in names])[which]
    spans = [pa.array(np.where(learned, x, 0)) for x in (before, before + text_sizes)]
    return pa.StructArray.from_arrays([formatted, *spans], FORMATTED.names)


@F.arrow_udf(FORMATTED)
def _formatted_turn(roles: pa.Array, texts: pa.Array) -> pa.Array:
    ends = np.cumsum(pc.binary_length(texts.fill_null("")).to_numpy(zero_copy_only=False), dtype=np.int64)
    parts, at = [], 0
    while at < len(texts):
        done = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, done + SLICE, side="right")))
        parts.append(_assembled(roles[at:to], texts[at:to]))
        at = to
    return pa.concat_arrays(parts) if parts else pa.array([], FORMATTED_ARROW)


def format_turns(turns: DataFrame) -> DataFrame:
    """``conv_id, turn, formatted, loss_start, loss_end`` of every turn.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. The loss covers the bytes of
    ``formatted`` from ``loss_start`` up to ``loss_end``: an assistant's escaped text, and nothing
    of other roles. Null roles and texts count as empty. Repeated rows are all formatted; an empty
    table gives no rows; other columns are ignored.
    """
    part = _formatted_turn(F.col("role").cast("string"), F.col("text").cast("string"))
    return turns.select("conv_id", "turn", part.alias("f")).select("conv_id", "turn", "f.*")


class _Digest:
    """What reading the formatted turns of one conversation gives."""

    def __init__(self, conv_id: int | None):
        self.conv_id, self.turns, self.loss_chars, self.chars = conv_id, 0, 0, 0
        self.all, self.loss = hashlib.sha256(), hashlib.sha256()

    def add(self, formatted: str, loss_start: int, loss_end: int) -> None:
        header, _, rest = formatted[len(START) :].partition("\n")
        text = unescape(rest[: -len(END)])
        self.all.update(f"{_role(header)}\n{text}\n".encode())
        self.turns += 1
        self.chars += len(formatted)
        if loss_end > loss_start:
            learned = unescape(formatted.encode()[loss_start:loss_end].decode())
            self.loss.update(learned.encode())
            self.loss_chars += len(learned)

    def row(self) -> tuple:
        sums = self.all.hexdigest(), self.loss_chars, self.loss.hexdigest()
        return self.conv_id, self.turns, *sums, self.chars


def _read_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]

    def batch(digests: list[_Digest]) -> pa.RecordBatch:
        columns = zip(*(d.row() for d in digests))
        return pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], names=names)

    current = None
    for rows in batches:
        done = []
        for conv_id, *turn in zip(*(c.to_pylist() for c in rows.columns)):
            if current is None or current.conv_id != conv_id:
                done += [current] if current else []
                current = _Digest(conv_id)
            current.add(*turn)
        if done:
            yield batch(done)
    if current:
        yield batch([current])


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Digests of each conversation's turns and loss text, read back from the formatted turns.

    Turns are taken in order of ``turn``, nulls first, equal ones in order of their formatted
    text. A conversation streams through its task turn by turn, so its length needs no memory.
    """
    ordered = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "formatted")
    return ordered.select("conv_id", "formatted", "loss_start", "loss_end").mapInArrow(
        _read_back,
        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string,"
        " formatted_chars long",
    )
