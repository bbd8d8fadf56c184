"""Packing documents into training sequences of a fixed length.

Documents longer than a sequence are first cut into full windows. What remains
is packed by best fit: the longest piece first, each into the open sequence with
the least room that still holds it, found in a tree over the remaining room.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwatch.llm.common import documents
from pitwatch.llm.token_units import TEXTS, shared_encoder, tokenizer_json

#: Tokens in a sequence, and the id after each document.
SEQUENCE, END = 2048, 1
#: Pieces that are packed together; bounds a task's memory, not what is packed.
BLOCK = 100_000
#: Sequence ids of a task start at its number times this.
IDS_PER_TASK = 1 << 40


class RoomTree:
    """Open sequences by remaining room; finds the tightest that fits in log(room) steps."""

    def __init__(self, most: int):
        self.leaves = 1 << most.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.open: dict[int, list[int]] = {}

    def add(self, room: int, sequence: int) -> None:
        self.open.setdefault(room, []).append(sequence)
        self._change(room, 1)

    def take(self, length: int) -> tuple[int, int] | None:
        """The sequence with the least room of at least ``length``, and its room."""
        node = self.leaves + length
        if not self.count[node]:
            while node > 1 and (node & 1 or not self.count[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node + (not self.count[2 * node])
        room = node - self.leaves
        self._change(room, -1)
        return self.open[room].pop(), room

    def _change(self, room: int, by: int) -> None:
        node = self.leaves + room
        while node:
            self.count[node] += by
            node >>= 1


def best_fit(lengths: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence and the offset there of each piece; lengths lie between 1 and ``most``."""
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    tree, opened = RoomTree(most), 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        found = tree.take(length)
        if found is None:
            found, opened = (opened, most), opened + 1
        sequence[i], room = found
        offset[i] = most - room
        if room > length:
            tree.add(room - length, int(sequence[i]))
    return sequence, offset


def token_pieces(docs: DataFrame, tokenizer: str, most: int = SEQUENCE, end: int = END) -> DataFrame:
    """Each document's ids with ``end`` after them, cut into pieces of at most ``most``.

    Columns: doc_id, start, length, doc_tokens, ids (little-endian unsigned 32-bit).
    A null or empty text gives one piece that holds ``end`` alone.
    """
    last = np.array([end], dtype="<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(tokenizer)
        for batch in (b.slice(at, TEXTS) for b in batches for at in range(0, b.num_rows, TEXTS)):  # few texts in memory at a time
            rows = []
            for doc_id, found in zip(batch.column(0).to_pylist(), encoder.encode_all(batch.column(1).to_pylist())):
                ids = found + last
                total = len(ids) // 4
                rows += [(doc_id, at, min(most, total - at), total, ids[4 * at:4 * (at + most)])
                         for at in range(0, total, most)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows) if rows else [()] * 5,
                                                (batch.schema.field(0).type, pa.int64(), pa.int64(), pa.int64(), pa.binary()))],
                names=["doc_id", "start", "length", "doc_tokens", "ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        cut, f"doc_id {kind}, start long, length long, doc_tokens long, ids binary")


def pack(pieces: DataFrame, most: int = SEQUENCE) -> DataFrame:
    """Add sequence_id and offset to pieces (doc_id, start, length, ...); other columns stay.

    Pieces are spread evenly over the tasks and packed there in blocks, so no
    step sees the whole corpus; each block leaves a few sequences with room.
    """

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, held, rows = TaskContext.get().partitionId() * IDS_PER_TASK, [], 0

        def packed() -> Iterator[pa.RecordBatch]:
            nonlocal first
            lengths = np.concatenate([b.column("length").to_numpy() for b in held])
            sequence, offset = best_fit(lengths, most)
            at = 0
            for b in held:
                here = slice(at, at := at + b.num_rows)
                yield pa.RecordBatch.from_arrays([*b.columns, pa.array(first + sequence[here]), pa.array(offset[here])],
                                                 names=[*b.schema.names, "sequence_id", "offset"])
            first += int(sequence.max()) + 1

        for batch in batches:
            if batch.num_rows:
                held.append(batch)
                rows += batch.num_rows
            if rows >= BLOCK:
                yield from packed()
                held, rows = [], 0
        if held:
            yield from packed()

    spread = pieces.repartition(F.xxhash64("doc_id", "start", "length"))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return spread.mapInArrow(place, f"{schema}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer_folder: str | None = None) -> DataFrame:
    """Where each piece of each document lies, with the crc32 of its ids."""
    pieces = token_pieces(docs, tokenizer_json("word_bpe_49k.json", tokenizer_folder))
    return pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of ``folder`` packed into sequences of 2048 tokens."""
    return pack_documents(documents(spark, folder))
