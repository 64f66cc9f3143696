"""Packing of tokenized documents into training sequences of a fixed length.

Documents are tokenized once and shuffled into groups of some ten thousand.
Within a group they arrive in random order and go, one by one, to the open
sequence where they leave the least room.  Open sequences are kept by free
room, with a bitset of the rooms in use, so the best fit is one bit search.
Their number is fixed: when one more is needed, the fullest is closed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketpulse.llm.batches import partitions_for, text_slices
from marketpulse.llm.tokens import ENCODED_AT_ONCE, text_encoder


class OpenSequences:
    """A bounded set of partly filled sequences, searched by best fit."""

    def __init__(self, length: int, limit: int):
        self.length, self.limit = length, limit
        self.rooms = 0  # bit r is set while some open sequence has r free places
        self.by_room: list[list[int]] = [[] for _ in range(length + 1)]
        self.open = self.started = 0

    def _take(self, room: int) -> int:
        sequences = self.by_room[room]
        sequence = sequences.pop()
        if not sequences:
            self.rooms ^= 1 << room
        self.open -= 1
        return sequence

    def place(self, size: int) -> tuple[int, int]:
        """The sequence a piece of ``size`` tokens goes to, and its offset there."""
        fitting = self.rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            sequence = self._take(room)
        else:
            room, sequence = self.length, self.started
            self.started += 1
        left = room - size
        if left:
            if self.open == self.limit:
                self._take((self.rooms & -self.rooms).bit_length() - 1)
            self.by_room[left].append(sequence)
            self.rooms |= 1 << left
            self.open += 1
        return sequence, self.length - room


def token_pieces(
    docs: DataFrame, tokenizer: str, *, length: int, end_id: int, id_column: str = "doc_id", text_column: str = "text",
) -> DataFrame:
    """Tokenize every text, add ``end_id``, and cut what is longer than ``length`` tokens.

    Returns the id and ``piece`` (from 0), ``start`` (tokens of the document
    before it), ``length`` and ``ids`` (little-endian unsigned 32-bit).  Only
    the first piece of a cut document may be shorter than ``length``.
    """
    docs = docs.select(id_column, text_column)
    schema = docs.select(id_column).withColumns({
        "piece": F.lit(0), "start": F.lit(0).cast("long"), "length": F.lit(0).cast("long"), "ids": F.lit(b""),
    }).schema
    end = np.uint32(end_id).astype("<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer)
        for batch in text_slices(batches, text_column, ENCODED_AT_ONCE):
            rows, numbers, starts, ids = [], [], [], []
            for row, packed in enumerate(encoder.encode([t or "" for t in batch.column(1).to_pylist()])):
                packed += end
                first = (len(packed) // 4 - 1) % length + 1
                bounds = [0, *range(4 * first, len(packed) + 1, 4 * length)]
                for piece, (a, b) in enumerate(zip(bounds, bounds[1:])):
                    rows.append(row)
                    numbers.append(piece)
                    starts.append(a // 4)
                    ids.append(packed[a:b])
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(rows)), pa.array(numbers, pa.int32()), pa.array(starts, pa.int64()),
                pa.array([len(i) // 4 for i in ids], pa.int64()), pa.array(ids, pa.binary()),
            ], names=schema.names)

    return docs.mapInArrow(cut, schema)


def pack_documents(
    docs: DataFrame, tokenizer: str, *, length: int = 2048, end_id: int = 0, open_sequences: int = 1024,
    group_rows: int = 20_000, id_column: str = "doc_id", text_column: str = "text",
) -> DataFrame:
    """Pack all documents into as few sequences of at most ``length`` tokens as best fit finds.

    Returns the pieces of :func:`token_pieces` with ``sequence_id`` (long) and
    ``offset`` (long), the piece's place in its sequence; the places of a
    sequence are filled without gaps from 0.  Sorting by both columns and
    joining ``ids`` gives the training data.

    ``tokenizer`` is the path of a ``tokenizers`` file that every executor
    can read.  Null and empty texts are packed as a lone ``end_id``; repeated
    rows are packed each; an empty table gives an empty result.
    """
    pieces = token_pieces(docs, tokenizer, length=length, end_id=end_id, id_column=id_column, text_column=text_column)
    schema = pieces.withColumns({"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long")}).schema

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences = OpenSequences(length, open_sequences)
        group = TaskContext.get().partitionId() << 40
        for batch in batches:
            places = [sequences.place(size) for size in batch.column("length").to_pylist()]
            numbers, offsets = np.array(places, dtype=np.int64).reshape(-1, 2).T
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(numbers + group), pa.array(offsets)], names=schema.names)

    groups = partitions_for(docs.count(), group_rows)
    return (
        pieces.repartition(groups, id_column, "piece")
        # By a hash, so that a task that runs again packs the same way.
        .sortWithinPartitions(F.xxhash64(id_column, "piece"), id_column, "piece", "length")
        .mapInArrow(pack, schema)
    )
