"""Token ids as Arrow files of equal-length sequences.

A corpus is one long run of ids in ascending document order, stored in files of
record batches. Each row is a sequence of a fixed number of ids and a mask that
is false where the last row is padded. Fixed-size lists have no offsets, so the
id at any place is found by arithmetic and read from the mapped file uncopied.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwatch.llm.common import documents, materialize
from pitwatch.llm.token_units import TEXTS, shared_encoder, tokenizer_json, vocabulary_size
from pitwatch.session import run_dir

SEQUENCE, END = 2048, 2
#: Sequences in a record batch.
BATCH = 256


def _open(uri: str) -> tuple[pa.fs.FileSystem, str]:
    return pa.fs.FileSystem.from_uri(uri if ":/" in uri else f"file://{uri}")


class SequenceWriter:
    """Writes a run of ids to one file, batch by batch."""

    def __init__(self, uri: str, kind: str):
        fs, path = _open(uri)
        fs.create_dir(path.rpartition("/")[0], recursive=True)
        self.kind, self.held, self.n, self.total = np.dtype(kind), [], 0, 0
        self.schema = pa.schema([("ids", pa.list_(pa.from_numpy_dtype(self.kind), SEQUENCE)),
                                 ("mask", pa.list_(pa.bool_(), SEQUENCE))])
        self.sink = fs.open_output_stream(path)
        self.file = pa.ipc.new_file(self.sink, self.schema)

    def add(self, ids: np.ndarray) -> None:
        self.held.append(ids.astype(self.kind))
        self.n += len(ids)
        self.total += len(ids)
        if self.n >= BATCH * SEQUENCE:
            run = np.concatenate(self.held)
            whole = len(run) // (BATCH * SEQUENCE) * BATCH * SEQUENCE
            for at in range(0, whole, BATCH * SEQUENCE):
                self._write(run[at:at + BATCH * SEQUENCE], BATCH * SEQUENCE)
            self.held, self.n = [run[whole:]], len(run) - whole

    def _write(self, run: np.ndarray, real: int) -> None:
        columns = [pa.FixedSizeListArray.from_arrays(pa.array(x), SEQUENCE) for x in (run, np.arange(len(run)) < real)]
        self.file.write_batch(pa.RecordBatch.from_arrays(columns, schema=self.schema))

    def close(self) -> None:
        if self.n:
            run = np.concatenate(self.held)
            self._write(np.pad(run, (0, -len(run) % SEQUENCE)), len(run))
        self.file.close()
        self.sink.close()


class SequenceReader:
    """Random access to the ids of one file; a local file is mapped, not read."""

    def __init__(self, uri: str):
        fs, path = _open(uri)
        self.source = pa.memory_map(path) if isinstance(fs, pa.fs.LocalFileSystem) else fs.open_input_file(path)
        self.file = pa.ipc.open_file(self.source)

    def ids(self, start: int, n: int) -> np.ndarray:
        """The ids from ``start`` to ``start + n``, without a copy if one record batch holds them."""
        parts, size = [], BATCH * SEQUENCE
        while n:
            at = start % size
            run = self.file.get_batch(start // size).column("ids").flatten().to_numpy()[at:at + n]
            parts.append(run)
            start, n = start + len(run), n - len(run)
        return parts[0] if len(parts) == 1 else np.concatenate(parts or [np.zeros(0, np.uint16)])


def write_token_files(docs: DataFrame, tokenizer: str, folder: str, end: int = END) -> DataFrame:
    """Write the corpus under ``folder`` and return where each document lies.

    Columns: doc_id, file, file_no (ascending with doc_id), file_start, start and
    n_tokens. Each document is followed by ``end``, which is all that a null or
    empty text has. Rows with a null id come first; rows with equal ids follow each
    other. Files of attempts that were repeated stay unlisted.
    """
    kind = "<u2" if max(vocabulary_size(tokenizer), end + 1) <= 1 << 16 else "<u4"

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, writer = shared_encoder(tokenizer), None
        number, last = TaskContext.get().partitionId(), np.array([end], dtype="<u4").tobytes()
        uri = f"{folder}/{number:06d}-{uuid.uuid4().hex[:12]}.arrow"
        for batch in batches:
            if not batch.num_rows:
                continue
            writer = writer or SequenceWriter(uri, kind)
            starts, counts = [], []
            for at in range(0, batch.num_rows, TEXTS):  # few texts in memory at a time
                for found in encoder.encode_all(batch.column("text").slice(at, TEXTS).to_pylist()):
                    ids = np.frombuffer(found + last, "<u4")
                    starts.append(writer.total)
                    counts.append(len(ids))
                    writer.add(ids)
            n = batch.num_rows
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([uri] * n), pa.array([number] * n, pa.int32()),
                 pa.array(starts, pa.int64()), pa.array(counts, pa.int64())],
                names=["doc_id", "file", "file_no", "file_start", "n_tokens"])
        if writer:
            writer.close()

    id_type = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    placed = materialize(rows.mapInArrow(
        write, f"doc_id {id_type}, file string, file_no int, file_start long, n_tokens long"), "token-index")
    # One row for each file, so that this window stays small.
    before = Window.orderBy("file_no").rowsBetween(Window.unboundedPreceding, -1)
    files = placed.groupBy("file_no").agg(F.sum("n_tokens").alias("tokens")).select(
        "file_no", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("before"))
    return placed.join(F.broadcast(files), "file_no").withColumn("start", F.col("before") + F.col("file_start")).drop("before")


def read_documents(index: DataFrame) -> DataFrame:
    """The ids of every document in ``index``, read back from its file: the index with ``ids`` (little-endian u4)."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uri, reader = None, None
        for batch in batches:
            found = []
            for name, at, n in zip(*(batch.column(c).to_pylist() for c in ("file", "file_start", "n_tokens"))):
                if name != uri:
                    uri, reader = name, SequenceReader(name)
                found.append(reader.ids(at, n).astype("<u4").tobytes())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.binary())],
                                             names=[*batch.schema.names, "ids"])

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in index.schema)
    return index.mapInArrow(read, f"{schema}, ids binary")


def tokenized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write the documents of ``folder`` as token files, and sum up each one's ids as read back."""
    index = write_token_files(documents(spark, folder), tokenizer_json("byte_bpe_50k.json"), run_dir(spark, "token-files"))
    return read_documents(index).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
