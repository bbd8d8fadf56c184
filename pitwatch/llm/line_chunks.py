"""Removing passages of several lines that the corpus holds more than once.

Line numbers alone do not give comparable passages: one inserted line would shift
all that follow. So every two neighbouring lines form a chunk, and a chunk ends at
every line; a passage of any length is found by its chunks, line by line, wherever
it stands. Chunks are counted over all documents, compared byte for byte, and
removed everywhere but at their first place, which stays whole even if other chunks
overlap it. So every two lines that stood together still do somewhere.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from pitwatch.llm.common import KeyFilter, documents, materialize, text_key


def chunk_ends(lines: list[str]) -> dict[int, int]:
    """The line numbers after which chunks end, each with the number of the chunk's first line.

    Blank lines do not count as lines of a passage; those between two others belong to the chunk.
    """
    filled = [i for i, x in enumerate(lines) if x and not x.isspace()]
    return {last + 1: first for first, last in zip(filled, filled[1:])}


def line_chunks(docs: DataFrame, texts: bool) -> DataFrame:
    """One row for each chunk: doc_id, row_key, its lines from ``first`` to before
    ``end``, digest and, if ``texts``, the chunk itself."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, first, end, digest, chunks = [], [], [], [], []
            for i, text in enumerate(batch.column("text").to_pylist()):
                lines = text.split("\n")
                for stop, start in chunk_ends(lines).items():
                    chunk = "\n".join(lines[start:stop]).encode()
                    rows.append(i)
                    first.append(start)
                    end.append(stop)
                    digest.append(xxhash.xxh3_128_digest(chunk))
                    chunks.append(chunk if texts else None)
            keys = batch.select(["doc_id", "row_key"]).take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [*keys.columns, pa.array(first, pa.int32()), pa.array(end, pa.int32()),
                 pa.array(digest, pa.binary()), pa.array(chunks, pa.binary())],
                names=["doc_id", "row_key", "first", "end", "digest", "chunk"])

    source = docs.where(F.contains("text", F.lit("\n"))).select("doc_id", text_key(F.col("text")).alias("row_key"), "text")
    return source.mapInArrow(cut, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, "
                                  "row_key struct<a: long, b: long>, first int, end int, digest binary, chunk binary")


def repeated_chunks(docs: DataFrame) -> DataFrame:
    """digest and first place of every chunk that stands at several places.

    Digests are counted first, so that only chunks that may be repeated are shuffled.
    Grouping by the chunk's bytes compares them; equal chunks of one task are summed
    up before the shuffle. A digest that two different chunks share is left out.
    """
    key, place = F.xxhash64("digest"), F.struct("doc_id", "row_key", "first", "end")
    counted = line_chunks(docs, texts=False).groupBy("digest").agg(F.count("*").alias("n")).where("n > 1")
    chunks = KeyFilter(counted, key).possible(line_chunks(docs, texts=True), key)
    return (chunks.groupBy("digest", "chunk").agg(F.count("*").alias("n"), F.min(place).alias("place"))
            .groupBy("digest").agg(F.count("*").alias("texts"), F.max("n").alias("n"), F.min("place").alias("place"))
            .where("texts = 1 AND n > 1").select("digest", "place"))


@F.pandas_udf(StringType())
def _without(text: pd.Series, gone: pd.Series) -> pd.Series:
    def cut(text: str, gone: Iterable[int]) -> str:
        dropped = set(gone)
        return "\n".join(x for i, x in enumerate(text.split("\n")) if i not in dropped)

    return pd.Series([None if g is None else cut(t, g) for t, g in zip(text, gone)], dtype=object)


def removed_lines(docs: DataFrame) -> DataFrame:
    """doc_id, row_key and the line numbers to remove, for each document that loses any.

    A line that also belongs to the first place of some chunk stays, so every repeated chunk is left whole there.
    """
    repeated = materialize(repeated_chunks(docs), "repeated-chunks")
    span, is_first = F.struct("first", "end"), F.struct("doc_id", "row_key", "first", "end").eqNullSafe(F.col("place"))
    numbers = lambda spans: F.flatten(F.transform(spans, lambda s: F.sequence(s["first"], s["end"] - 1)))
    places = (line_chunks(docs, texts=False).drop("chunk").join(repeated, "digest").groupBy("doc_id", "row_key")
              .agg(F.collect_set(F.when(is_first, span)).alias("kept"), F.collect_set(F.when(~is_first, span)).alias("later")))
    return places.select("doc_id", "row_key", F.array_except(numbers("later"), numbers("kept")).alias("gone")).where("size(gone) > 0")


def remove_repeated_chunks(docs: DataFrame, count: str | None = "removed_lines") -> DataFrame:
    """``docs`` with every column, each text without its repeated chunks, and the number of lines removed.

    That number gets the name ``count``, or is left out if it is None.

    The first place is the lowest (doc_id, text digest, line); rows that agree in id
    and text are treated alike. Null, empty and single-line texts stay as they are.
    A text that loses all its lines becomes empty.
    """
    spans = materialize(removed_lines(docs), "removed-lines").withColumnsRenamed({"doc_id": "at_id", "row_key": "at_key"})
    listed, key = KeyFilter(spans, spans["at_key"]["a"]), text_key(docs["text"])
    # Only texts that may lose lines are sent to where their spans are.
    joined = listed.possible(docs, key["a"]).join(spans, docs["doc_id"].eqNullSafe(spans["at_id"]) & (key == spans["at_key"]), "left")
    # Later filters on the text would run a deterministic function once more below them, in a worker of its own.
    changed = _without.asNondeterministic()(F.when(spans["gone"].isNotNull(), docs["text"]), spans["gone"])
    text = F.when(spans["gone"].isNull(), docs["text"]).otherwise(changed)
    lines = [] if count is None else [F.when(spans["gone"].isNull(), 0).otherwise(F.size(spans["gone"])).cast("long").alias(count)]
    none = [F.lit(0).cast("long")] * len(lines)
    done = joined.select(*(text.alias("text") if c == "text" else docs[c] for c in docs.columns), *lines)
    return done.union(listed.unlisted(docs, key["a"]).select(*(docs[c] for c in docs.columns), *none))


def deduplicated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without the passages that stand elsewhere before."""
    return remove_repeated_chunks(documents(spark, folder).select("doc_id", "text"))
