"""Best-fit packing of tokenized documents into sequences of a fixed length.

Every task packs the pieces it reads best-fit, longest first. Nearly full sequences are final;
the others become the items of another round, in which fewer tasks each repack the leftovers of
several. What counts as nearly full loosens from round to round until only sequences at most
half full go on. Leftovers that fit nothing else stay many, so the tasks of a round follow their
number, and the rounds end once they no longer save a sequence.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.tables import stored
from quarry.llm.word_tokenizer import piece_ids

#: Items packed at once by a task.
WINDOW = 100_000
#: Tasks whose leftovers meet in one task of the next round.
FAN_IN = 8

PIECE = pa.struct(
    [
        ("doc_id", pa.int64()),
        ("piece", pa.int32()),
        ("start", pa.int64()),
        ("length", pa.int64()),
        ("ids_crc32", pa.int64()),
    ]
)
BINS = pa.schema([("filled", pa.int64()), ("members", pa.list_(PIECE))])
BINS_DDL = (
    "filled long, members array<struct<doc_id:long,piece:int,start:long,length:long,ids_crc32:long>>"
)
PLACED_DDL = (
    "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
)


def best_fit(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """The bin of every item when each, longest first, goes to the fullest bin that holds it."""
    room: list[list[int]] = [[] for _ in range(capacity + 1)]
    has_room = 0  # bit r is set while a bin with r free places exists
    bins = np.empty(len(lengths), np.int64)
    opened = 0
    order = np.argsort(-lengths, kind="stable")
    for item, length in zip(order.tolist(), lengths[order].tolist()):
        fitting = has_room >> length
        if fitting:
            free = length + (fitting & -fitting).bit_length() - 1
            chosen = room[free].pop()
            if not room[free]:
                has_room ^= 1 << free
        else:
            free, chosen = capacity, opened
            opened += 1
        free -= length
        room[free].append(chosen)
        has_room |= 1 << free
        bins[item] = chosen
    return bins


def _joined(filled: np.ndarray, members: pa.ListArray, capacity: int) -> pa.RecordBatch:
    """Pack bins (or single pieces) as items and join the members of those that share a bin."""
    bins = best_fit(filled, capacity)
    order = np.argsort(bins, kind="stable")
    starts = np.flatnonzero(np.diff(bins[order], prepend=-1))
    members = members.take(pa.array(order))
    ends = np.append(members.offsets.to_numpy()[starts], len(members.flatten()))
    merged = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), members.flatten())
    return pa.record_batch([pa.array(np.add.reduceat(filled[order], starts)), merged], schema=BINS)


def _packer(capacity: int, window: int):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) >= window:
                yield from packed(held)
                held = []
        yield from packed(held)

    def packed(held: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(held).combine_chunks() if held else None
        if table is not None and table.num_rows:
            members = table["members"].combine_chunks()
            members = members.chunk(0) if isinstance(members, pa.ChunkedArray) else members
            yield _joined(table["filled"].to_numpy(), members, capacity)

    return pack


def _tokenized(tokenizer_file: str, end_id: int, capacity: int):
    """Texts -> one bin per piece, holding just that piece."""
    end = np.array([end_id], "<u4").tobytes()

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = piece_ids(tokenizer_file)
        for batch in batches:
            rows = []
            for doc_id, ids in zip(batch.column(0).to_pylist(), known.of_texts(batch.column(1))):
                ids += end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    cut = ids[at : at + 4 * capacity]
                    rows.append((doc_id, piece, at // 4, len(cut) // 4, zlib.crc32(cut)))
            if rows:
                columns = [pa.array(c, f.type) for c, f in zip(zip(*rows), PIECE)]
                pieces = pa.StructArray.from_arrays(columns, fields=list(PIECE))
                each = pa.array(np.arange(len(rows) + 1, dtype=np.int32))
                members = pa.ListArray.from_arrays(each, pieces)
                yield pa.record_batch([columns[3], members], schema=BINS)

    return tokenize


def _placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the bins of a task and give every member its offset."""
    number = TaskContext.get().partitionId() << 33
    for batch in batches:
        if not batch.num_rows:
            continue
        members = batch.column(1)
        pieces = members.flatten()
        counts = np.diff(members.offsets.to_numpy())
        lengths = pieces.field("length").to_numpy()
        before = np.cumsum(lengths) - lengths
        firsts = np.cumsum(counts) - counts
        offsets = before - np.repeat(before[firsts], counts)
        sequences = np.repeat(np.arange(number, number + batch.num_rows), counts)
        number += batch.num_rows
        columns = [*pieces.flatten(), pa.array(sequences), pa.array(offsets)]
        yield pa.record_batch(columns, names=[*(f.name for f in PIECE), "sequence_id", "offset"])


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    capacity: int = 2048,
    end_id: int = 0,
    window: int = WINDOW,
) -> DataFrame:
    """Pack every document, tokenized and closed by ``end_id``, into sequences of ``capacity``.

    Only documents longer than a sequence are cut. Returns one row per piece: its place in the
    document (``piece``, ``start``, ``length``), a checksum of its ids, and its place in a
    sequence (``sequence_id``, ``offset``). A null or empty text is a document of one token;
    repeated rows are packed as often as they occur; a null id is kept. A task packs ``window`` items at
    once. An empty table gives no
    rows, and other columns are ignored.
    """
    texts = docs.select(F.col(id_column).cast("long"), F.col(text_column).cast("string"))
    tokenize, pack = _tokenized(tokenizer_file, end_id, capacity), _packer(capacity, window)
    bins = texts.mapInArrow(lambda batches: pack(tokenize(batches)), BINS_DDL)
    bins = stored(bins, "packing")
    tasks, slack, final = bins.rdd.getNumPartitions(), max(1, capacity // 128), []
    while tasks > 1:
        final.append(bins.filter(F.col("filled") >= capacity - slack))
        rest = bins.filter(F.col("filled") < capacity - slack)
        before = rest.count()
        tasks = max(-(-tasks // FAN_IN), -(-before // window))
        bins = stored(rest.repartition(tasks).mapInArrow(pack, BINS_DDL), "packing")
        if slack == capacity // 2 and bins.count() == before:
            break
        slack = min(2 * slack, capacity // 2)
    return reduce(DataFrame.union, [*final, bins]).mapInArrow(_placed, PLACED_DDL)
