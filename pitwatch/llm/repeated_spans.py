"""Removing every byte that lies in a 400-byte string found more than once.

Comparing all suffixes of a corpus would mean sorting all of it at once. Instead,
each 400-byte window names an anchor, the 128-byte stretch in it with the lowest
hash; equal windows name equal anchors. So only stretches around anchors that occur
several times can hold repeats. Equal stretches are settled by digests. The others
are dealt to shards by anchor, where a suffix array finds the windows they share;
an anchor with very many stretches fills several shards, whose remaining windows
are merged by digest. Each repeated window is marked as its string's first place or
a later one, so a caller can cut all copies or leave the first.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, StructType

from pitwatch.llm.common import KeyFilter, documents, materialize, text_key

WINDOW, ANCHOR = 400, 128
#: Bytes hashed at a time; also the longest stretch of one text whose places fit the packed minimum.
CHUNK, PLACE_BITS = 1 << 18, 24
#: Stretches of one anchor in a shard, and bytes sorted at a time; sorting takes over a hundred times as much memory.
SHARD, SORTED = 4000, 1 << 19

_A, _B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


def _anchor_hashes(data: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the ANCHOR bytes from each place on."""
    x = data.astype(np.uint64)
    for n in (1, 2, 4):
        x = x[:-n] | x[n:] << np.uint64(8 * n)
    n = 8
    while n < ANCHOR:
        x = (x[:-n] * _A ^ x[n:]) * _B
        x ^= x >> np.uint64(31)
        n *= 2
    return x


def window_runs(data: np.ndarray, first: np.ndarray, end: np.ndarray, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with one anchor: first window, number of windows, anchor's hash.

    ``first`` and ``end`` bound the texts in ``data``; windows do not cross them.
    """
    hashes = _anchor_hashes(data)
    mask = np.uint64((1 << PLACE_BITS) - 1)
    low = hashes & ~mask | np.arange(len(hashes), dtype=np.uint64)
    size, width = 1, window - ANCHOR + 1
    while 2 * size <= width:
        low = np.minimum(low[:-size], low[size:])
        size *= 2
    if size < width:
        low = np.minimum(low[:size - width], low[width - size:])
    anchor = (low & mask).astype(np.int64)
    inside = np.zeros(len(data) + 1, np.int8)
    long = end - first >= window
    np.add.at(inside, first[long], 1)
    np.add.at(inside, end[long] - window + 1, -1)
    inside = np.cumsum(inside)[:len(anchor)].astype(bool)
    starts = inside.copy()
    starts[1:] &= (anchor[1:] != anchor[:-1]) | ~inside[:-1]
    starts[first[long]] = True
    at = np.flatnonzero(starts)
    stop = np.append(at[1:], len(anchor))
    count = np.cumsum(np.append(0, inside))
    return at, count[stop] - count[at], hashes[anchor[at]]


def repeated_windows(stretches: list[bytes], windows: list[int], window: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """For all windows of the stretches, in order: whether another one is equal, and a number that equal ones share.

    Suffixes are ranked by their first 8 bytes, then by twice as many in each round;
    only suffixes that still share their rank are sorted again.
    """
    data = np.frombuffer(b"".join(stretches) + bytes(2 * window), np.uint8)
    x = data.astype(np.uint64)
    for n in (1, 2, 4):
        x = x[:-n] | x[n:] << np.uint64(8 * n)
    n = len(x)
    order = np.argsort(x, kind="stable")
    new = np.append(True, x[order][1:] != x[order][:-1])
    rank = np.empty(n, np.int64)
    rank[order] = np.flatnonzero(new)[np.cumsum(new) - 1]

    def refine(rank: np.ndarray, open_places: np.ndarray, ahead: int) -> tuple[np.ndarray, np.ndarray]:
        """Ranks after comparing ``ahead`` further on, and the places that still share theirs."""
        further = rank[np.minimum(open_places + ahead, n - 1)]
        by = np.lexsort((further, rank[open_places]))
        places, old, further = open_places[by], rank[open_places][by], further[by]
        if not len(places):
            return rank, places
        group = np.append(True, old[1:] != old[:-1])
        part = group | np.append(True, further[1:] != further[:-1])
        index = np.arange(len(places))
        since = index[part][np.cumsum(part) - 1] - index[group][np.cumsum(group) - 1]
        out = rank.copy()
        out[places] = old + since
        alone = part & np.append(part[1:], True)
        return out, places[~alone]

    shared = np.append(np.diff(np.flatnonzero(np.append(new, True))), 0)[np.cumsum(new) - 1] > 1
    places, depth = order[shared], 8
    while 2 * depth <= window:
        rank, places = refine(rank, places, depth)
        depth *= 2
    offsets = np.cumsum([0, *map(len, stretches[:-1])])
    starts = np.concatenate([np.arange(o, o + w) for o, w in zip(offsets, windows)])
    is_open = np.zeros(n, bool)
    is_open[places] = True
    rank, places = refine(rank, starts[is_open[starts]], window - depth)
    is_open[:] = False
    is_open[places] = True
    return is_open[starts], rank[starts]


def _runs(docs: DataFrame, window: int) -> DataFrame:
    """All runs of windows: anchor, stretch (digest of all bytes the run's windows cover), doc_id, row_key, first, n."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("data").to_pylist()
            pieces = [(i, s, t[s:s + CHUNK + window - 1]) for i, t in enumerate(texts)
                      for s in range(0, max(0, len(t) - window) + 1, CHUNK) if len(t) - s >= window]
            held, size, out = [], 0, []
            for piece in (*pieces, None):
                if piece:
                    held.append(piece)
                    size += len(piece[2])
                if held and (piece is None or size >= CHUNK):
                    joined, lengths = b"".join(t for _, _, t in held), np.array([len(t) for _, _, t in held])
                    end = np.cumsum(lengths)
                    at, n, anchors = window_runs(np.frombuffer(joined, np.uint8), end - lengths, end, window)
                    which = np.searchsorted(end, at, "right")
                    digests = np.fromiter((xxhash.xxh3_64_intdigest(joined[a:b]) for a, b in zip(at.tolist(), (at + n + window - 1).tolist())),
                                          np.uint64, len(at))
                    doc, base = np.array([i for i, _, _ in held]), np.array([s for _, s, _ in held])
                    out.append((anchors.view(np.int64), digests.view(np.int64), doc[which], at - (end - lengths)[which] + base[which], n))
                    held, size = [], 0
            if out:
                anchor, digest, doc, first, n = map(np.concatenate, zip(*out))
                keys = batch.select(["doc_id", "row_key"]).take(pa.array(doc))
                yield pa.RecordBatch.from_arrays([pa.array(anchor), pa.array(digest), *keys.columns, pa.array(first), pa.array(n)],
                                                 names=["anchor", "stretch", "doc_id", "row_key", "first", "n"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    source = docs.where(F.octet_length("text") >= window).select(
        "doc_id", text_key(F.col("text"))["a"].alias("row_key"), F.col("text").cast("binary").alias("data"))
    return source.mapInArrow(rows, f"anchor long, stretch long, doc_id {kind}, row_key long, first long, n long")


def _meetings(runs: DataFrame, shard: int) -> DataFrame:
    """The runs whose anchor occurs again, with ``copies`` (of the whole stretch), ``shards`` and ``stays``.

    ``stays`` marks the first place of each different stretch. ``shards`` is set for
    those of an anchor that has several; these are compared further, all others are settled.
    """

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in chain(batches, [None]):
            if batch is not None:
                held = pa.Table.from_batches([batch]) if held is None else pa.concat_tables([held, pa.Table.from_batches([batch])])
            if held is None or not held.num_rows:
                continue
            anchor, stretch = held.column("anchor").to_numpy(), held.column("stretch").to_numpy()
            new = np.append(True, anchor[1:] != anchor[:-1])
            starts = np.flatnonzero(new)
            done = len(anchor) if batch is None else int(starts[-1])
            if not done:
                continue
            kind = (new | np.append(True, stretch[1:] != stretch[:-1]))[:done]
            new = new[:done]
            copies = np.diff(np.append(np.flatnonzero(kind), done))[np.cumsum(kind) - 1]
            group = np.cumsum(new) - 1
            kinds = np.bincount(group, kind)[group]
            shards = np.where(kind & (kinds > 1), -(-kinds // shard), 0).astype(np.int64)
            keep = np.flatnonzero((copies > 1) | (shards > 0))
            table = held.slice(0, done).take(pa.array(keep)).append_column("copies", pa.array(copies[keep])).append_column(
                "shards", pa.array(shards[keep])).append_column("stays", pa.array(kind[keep]))
            yield from table.combine_chunks().to_batches()
            held = held.slice(done)

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in runs.schema)
    return runs.repartition("anchor").sortWithinPartitions("anchor", "stretch", "doc_id", "row_key", "first").mapInArrow(
        settle, f"{schema}, copies long, shards long, stays boolean")


def _shared_windows(docs: DataFrame, open_runs: DataFrame, window: int) -> DataFrame:
    """doc_id, row_key, first, n and ``stays`` (whether it is the first place) for the repeated windows of ``open_runs``."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    run = "struct<anchor: long, first: long, n: long, copies: long, shards: long>"
    listed = open_runs.groupBy("doc_id", "row_key").agg(F.collect_list(F.struct("anchor", "first", "n", "copies", "shards")).alias("runs"))
    listed = materialize(listed, "open-runs")
    key = text_key(docs["text"])["a"]
    some = KeyFilter(listed, listed["row_key"]).possible(docs, key)
    texts = some.join(listed, docs["doc_id"].eqNullSafe(listed["doc_id"]) & (key == listed["row_key"])).select(
        listed["doc_id"], listed["row_key"], F.explode("runs").alias("run"), docs["text"].cast("binary").alias("data"))
    # The stretch is cut out before anything is sent on.
    texts = texts.select("doc_id", "row_key", "run.*", F.substring("data", F.col("run.first").cast("int") + 1,
                                                                   F.col("run.n").cast("int") + window - 1).alias("data"))
    shard = F.pmod(F.xxhash64("doc_id", "row_key", "first"), F.col("shards"))
    dealt = texts.withColumn("shard", shard).repartition("anchor", "shard").sortWithinPartitions("anchor", "shard")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, last = [], 0, None

        def found() -> pa.RecordBatch:
            held.sort(key=lambda r: (r["doc_id"] is not None, r["doc_id"], r["row_key"], r["first"]))
            again, number = repeated_windows([r["data"] for r in held], [r["n"] for r in held], window)
            lowest = np.zeros(len(number), bool)
            lowest[np.unique(number, return_index=True)[1]] = True
            out, at = [], 0
            for r in held:
                here = slice(at, at + r["n"])
                repeated, stays = again[here] | (r["copies"] > 1), lowest[here]
                sent = stays & (r["shards"] > 1)  # other shards may hold earlier places: each different window once
                for first in (False, True):
                    flags = repeated & (stays == first) & ~sent
                    edges = np.flatnonzero(np.diff(np.concatenate([[0], flags.view(np.int8), [0]])))
                    out += [(r["doc_id"], r["row_key"], r["first"] + a, b - a, first, None) for a, b in edges.reshape(-1, 2).tolist()]
                out += [(r["doc_id"], r["row_key"], r["first"] + i, 1, bool(repeated[i]), xxhash.xxh3_128_digest(r["data"][i:i + window]))
                        for i in np.flatnonzero(sent).tolist()]
                at += r["n"]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out) if out else [()] * 6, types)],
                                              names=["doc_id", "row_key", "first", "n", "stays", "digest"])

        types = None
        for batch in batches:
            types = [batch.schema.field("doc_id").type, pa.int64(), pa.int64(), pa.int64(), pa.bool_(), pa.binary()]
            for r in batch.to_pylist():
                if size >= SORTED and (r["anchor"], r["shard"]) != last:
                    yield found()
                    held, size = [], 0
                held.append(r)
                size += len(r["data"])
                last = (r["anchor"], r["shard"])
        if held:
            yield found()

    spans = materialize(dealt.mapInArrow(search, f"doc_id {kind}, row_key long, first long, n long, stays boolean, digest binary"),
                        "shared-windows")
    sent, place = spans.where("digest IS NOT NULL"), F.struct("doc_id", "row_key", "first")
    # In these rows ``stays`` tells whether the window is repeated in its own shard.
    again = sent.groupBy("digest").agg(F.count("*").alias("shards"), F.max("stays").alias("repeated"), F.min(place).alias("lowest"))
    across = sent.join(again.where("shards > 1 OR repeated"), "digest").withColumn("stays", place.eqNullSafe(F.col("lowest")))
    return spans.where("digest IS NULL").drop("digest").unionByName(across.select("doc_id", "row_key", "first", "n", "stays"))


def repeated_spans(docs: DataFrame, shard: int = SHARD, window: int = WINDOW) -> DataFrame:
    """doc_id, row_key and the list of repeated spans (first byte, length n), for every document that has any.

    Every string of ``window`` bytes in a span is found elsewhere too. A span that ``stays`` holds the first places of its strings, by doc_id, text digest and offset.
    ``shard`` is how many stretches of one anchor are compared in one task.
    """
    met = materialize(_meetings(_runs(docs, window), shard), "met-runs")
    spans = met.where("shards = 0").select("doc_id", "row_key", "first", "n", "stays").unionByName(
        _shared_windows(docs, met.where("shards > 0"), window))
    return spans.groupBy("doc_id", "row_key").agg(F.collect_set(F.struct("first", (F.col("n") + window - 1).alias("n"), "stays")).alias("spans"))


def cut_spans(data: bytes, spans: list[dict] | np.ndarray | None) -> tuple[bytes, int]:
    """What is left of ``data`` without the spans, and how many separate runs went."""
    if spans is None or not len(spans):
        return data, 0
    kept, at, runs = [], 0, 0
    end = -1
    for first, n in sorted((s["first"], s["n"]) for s in spans):
        if first > end:
            kept.append(data[max(at, 0):first])
            runs += 1
        end = max(end, first + n)
        at = end
    return b"".join(kept) + data[at:], runs


def cut_later_places(data: bytes, spans: list[dict] | np.ndarray) -> tuple[bytes, int]:
    """As ``cut_spans``, but the first place of each string stays whole, and so does every character that is not all in the cut."""
    gone = np.zeros(len(data), bool)
    for s in sorted(spans, key=lambda s: s["stays"]):
        gone[s["first"]:s["first"] + s["n"]] = not s["stays"]
    codes = np.frombuffer(data, np.uint8)
    starts = np.flatnonzero(codes & 0xC0 != 0x80)
    gone = np.repeat(np.logical_and.reduceat(gone, starts), np.diff(np.append(starts, len(data))))
    return codes[~gone].tobytes(), int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1))


@F.pandas_udf(StructType().add("kept", BinaryType()).add("runs", IntegerType()))
def _cut(data: pd.Series, spans: pd.Series, whole: pd.Series, first_stays: pd.Series) -> pd.DataFrame:
    rows = [(None, None) if s is None else cut_later_places(d, s) if f else cut_spans(d, s) for d, s, f in zip(data, spans, first_stays)]
    rows = [(k.decode("utf-8", "ignore").encode(), r) if k and w else (k, r) for (k, r), w in zip(rows, whole)]
    return pd.DataFrame({"kept": pd.Series([k for k, _ in rows], dtype=object), "runs": pd.Series([r for _, r in rows], dtype="Int32")})


def _cut_rows(docs: DataFrame, shard: int, whole_characters: bool, first_stays: bool = False, window: int = WINDOW) -> DataFrame:
    """``row`` (all columns of ``docs``) and ``cut`` (kept and runs; null fields where nothing repeats)."""
    spans = materialize(repeated_spans(docs.select("doc_id", "text"), shard, window), "repeated-spans").withColumnsRenamed(
        {"doc_id": "at_id", "row_key": "at_key"})
    listed, key = KeyFilter(spans, spans["at_key"]), text_key(docs["text"])["a"]
    # Only texts that may hold repeats are sent to where their spans are.
    joined = listed.possible(docs, key).join(spans, docs["doc_id"].eqNullSafe(spans["at_id"]) & (key == spans["at_key"]), "left")
    data = F.when(spans["spans"].isNotNull(), F.coalesce(docs["text"], F.lit("")).cast("binary"))
    # Later filters on the result would run a deterministic function once more below them, in a worker of its own.
    cut = _cut.asNondeterministic()(data, spans["spans"], F.lit(whole_characters), F.lit(first_stays))
    row = F.struct(*(docs[c] for c in docs.columns)).alias("row")
    whole = listed.unlisted(docs, key).select(row, F.lit(None).cast(_cut.returnType).alias("cut"))
    return joined.select(row, cut.alias("cut")).union(whole)


def remove_repeated_spans(docs: DataFrame, shard: int = SHARD) -> DataFrame:
    """``docs`` with all columns, and kept (the UTF-8 bytes that remain) and n_spans.

    Matches never cross documents. Null and empty texts have no bytes, and texts of
    fewer than 400 bytes stay whole. Repeated rows are copies of each other. Columns
    of ``docs`` that are called kept or n_spans are replaced.
    """
    row, cut = F.col("row"), F.col("cut")
    return _cut_rows(docs, shard, False).select(
        *(row.getField(c).alias(c) for c in docs.columns if c not in ("kept", "n_spans")),
        F.coalesce(cut["kept"], row["text"].cast("binary"), F.lit("").cast("binary")).alias("kept"),
        F.coalesce(cut["runs"], F.lit(0)).cast("long").alias("n_spans"))


def texts_without_repeats(docs: DataFrame, first_stays: bool = False, shard: int = SHARD, window: int = WINDOW) -> DataFrame:
    """``docs`` with the same columns and shortened texts.

    All copies of a repeated string of ``window`` bytes (more than the anchor's 128) go, and so does a character that was cut in half. With
    ``first_stays`` the first place of each string and characters cut in half stay whole,
    so nothing is lost that no other place holds.
    """
    row, cut = F.col("row"), F.col("cut")
    text = F.when(cut["runs"] > 0, cut["kept"].cast("string")).otherwise(row["text"])
    return _cut_rows(docs, shard, True, first_stays, window).select(*((text if c == "text" else row.getField(c)).alias(c) for c in docs.columns))


def without_repeated_spans(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document of ``folder`` repeats, and the digest of what remains."""
    done = remove_repeated_spans(documents(spark, folder).select("doc_id", "text"))
    n = F.octet_length(F.coalesce("text", F.lit(""))).cast("long")
    return done.select("doc_id", n.alias("n_bytes"), (n - F.octet_length("kept")).alias("n_removed"), "n_spans",
                       F.sha2("kept", 256).alias("kept_sha256"))
