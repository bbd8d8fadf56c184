"""Near duplicates: an exact join of word 5-gram sets at a Jaccard similarity of 0.75.

Documents with equal sets are one node. A first round links most near copies:
nodes that share several minimum hashes are compared with one leader, so a family
of thousands costs as many comparisons, not their square. A second round makes the
result complete: two similar sets always share n-grams in their first quarters in
any global order, so a node is compared with all families it meets there and is not
yet linked with. A family's ordered sets stand in prefix trees that queries traverse.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwatch.llm.common import KeyFilter, documents, materialize, text_key
from pitwatch.llm.components import connected_components

WORDS = 5
#: Minimum hashes of a node, one for each class of n-grams, and how many must name the same leader.
CLASSES, AGREEING = 8, 2
#: Frequent n-grams that come last in the global order; the order changes the work, never the result.
MOST_FREQUENT, LOCAL_REPEATS, COUNTED = 1_000_000, 3, 4_000_000
#: How much further, as a part of its size, a node looks beyond its first quarter to meet others several times.
FURTHER = 16
#: Nodes in one tree.
GROUP = 256

_A, _B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


def ngrams(text: str | None) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's word 5-grams; of all its words if there are fewer.

    Words are cut at ASCII white space and A-Z is lower-cased.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(WORDS, len(words))
    if not width:
        return hashes
    n = len(words) - width + 1
    mixed = np.full(n, width, np.uint64)
    for i in range(width):
        mixed = (mixed ^ hashes[i:i + n]) * _A
        mixed ^= mixed >> np.uint64(29)
    mixed = np.sort(mixed * _B)
    return mixed[np.append(True, mixed[1:] != mixed[:-1])]


def similar(overlap: int, a: int, b: int) -> bool:
    """Whether sets of ``a`` and ``b`` members with this overlap have a Jaccard similarity of 0.75."""
    return 7 * overlap >= 3 * (a + b)


class PrefixTree:
    """Ordered sets in a tree whose edges hold runs of members, so common beginnings are compared once."""

    def __init__(self, run: np.ndarray | None = None):
        self.run = np.zeros(0, np.uint64) if run is None else run
        self.below: dict[int, PrefixTree] = {}
        self.names: list[int] = []
        self.longest = 0

    def add(self, members: np.ndarray, name: int) -> None:
        tree, at, size = self, 0, len(members)
        while True:
            tree.longest = max(tree.longest, size)
            if at == size:
                tree.names.append(name)
                return
            first = int(members[at])
            child = tree.below.get(first)
            if child is None:
                child = tree.below[first] = PrefixTree(members[at:])
                child.names, child.longest = [name], size
                return
            n = min(len(child.run), size - at)
            other = np.flatnonzero(child.run[:n] != members[at:at + n])
            common = int(other[0]) if len(other) else n
            if common < len(child.run):  # the edge forks here
                fork = PrefixTree(child.run[:common])
                child.run, fork.longest = child.run[common:], child.longest
                fork.below[int(child.run[0])] = child
                tree.below[first] = child = fork
            tree, at = child, at + common

    def like(self, members: np.ndarray) -> list[int]:
        """Names of all sets that are similar to ``members``; subtrees that cannot reach it are left out."""
        found, stack, n = [], [(self, 0, 0)], len(members)
        while stack:
            tree, overlap, depth = stack.pop()
            if len(tree.run):
                at = np.minimum(np.searchsorted(members, tree.run), n - 1)
                overlap += int(np.count_nonzero(members[at] == tree.run))
                depth += len(tree.run)
            if tree.names and similar(overlap, n, depth):
                found += tree.names
            # At best all that remains of the longest set below is shared.
            if 7 * (overlap - depth) + 4 * tree.longest >= 3 * n:
                stack += [(child, overlap, depth) for child in tree.below.values()]
        return found


def _per_text(docs: DataFrame, function: Callable[[np.ndarray], tuple], names: str, types: list[pa.DataType]) -> DataFrame:
    """The rows of ``docs`` without their text (the last column), with ``function``'s values for its n-grams."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [function(ngrams(text)) for text in batch.column(batch.num_columns - 1).to_pylist()]
            columns = [pa.array([v[i] for v in values], t) for i, t in enumerate(types)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *columns],
                                             names=[*batch.schema.names[:-1], *(x.split()[0] for x in names.split(", "))])

    kept = "".join(f"{f.name} {f.dataType.simpleString()}, " for f in docs.schema.fields[:-1])
    return docs.mapInArrow(rows, kept + names)


def _node(grams: np.ndarray) -> int:
    return xxhash.xxh3_64_intdigest(grams.tobytes()) - (1 << 63)


def frequent_ngrams(docs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of the n-grams that most documents hold, a bounded number of them, and their counts.

    Every task counts its documents' n-grams and passes on those it meets several times.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, np.ndarray] = {}
        size = 0

        def repeated() -> pa.RecordBatch:
            values, counts = np.unique(np.concatenate(list(held.values())), return_counts=True)
            often = counts >= LOCAL_REPEATS
            return pa.RecordBatch.from_arrays([pa.array(values[often].view(np.int64)), pa.array(counts[often])], names=["gram", "n"])

        for batch in batches:
            for text in batch.column(0).to_pylist():
                grams = ngrams(text)
                if held.setdefault(_node(grams), grams) is grams:
                    size += len(grams)
                if size > COUNTED:
                    yield repeated()
                    held, size = {}, 0
        if held:
            yield repeated()

    top = (docs.select("text").mapInArrow(counted, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))
           .orderBy(F.desc("n"), "gram").limit(MOST_FREQUENT).toArrow())
    grams, counts = top.column("gram").to_numpy().view(np.uint64), top.column("n").to_numpy()
    order = np.argsort(grams)
    return grams[order], counts[order]


def compare(docs: DataFrame, nodes: DataFrame, families: DataFrame, queries: DataFrame) -> DataFrame:
    """Similar pairs (a, b) of a query's node and a member of the family it names.

    ``families`` has family and node, ``queries`` node and family, ``nodes`` one row of
    ``docs`` for each node (node, doc_id, row_key). A large family fills several trees,
    and its queries visit each of them, so no task holds it whole.
    """
    queries = materialize(queries, "queries")
    asked = families.join(queries.select("family").distinct(), "family")
    trees = asked.groupBy("family").agg(F.ceil(F.count("*") / GROUP).cast("int").alias("trees"))
    members = asked.join(trees, "family").select("family", F.pmod(F.xxhash64("node"), "trees").cast("int").alias("tree"), F.lit(0).alias("role"), "node")
    visits = queries.join(trees, "family").select("family", F.explode(F.sequence(F.lit(0), F.col("trees") - 1)).alias("tree"), F.lit(1).alias("role"), "node")
    wanted = materialize(members.unionByName(visits).join(nodes, "node"), "compared")
    some = KeyFilter(wanted, wanted["row_key"]["a"]).possible(docs, text_key(docs["text"])["a"])
    texts = some.join(wanted, (text_key(docs["text"]) == wanted["row_key"]) & docs["doc_id"].eqNullSafe(wanted["doc_id"]))
    texts = texts.select("family", "tree", "role", "node", docs["text"]).repartition("family", "tree").sortWithinPartitions(
        "family", "tree", "role", "node")

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, tree = None, PrefixTree()
        for batch in batches:
            links = []
            for family, number, role, node, text in zip(*(c.to_pylist() for c in batch.columns)):
                if last is None or (family, number) != last[:2]:
                    tree = PrefixTree()
                if (family, number, role, node) == last:
                    continue
                last, grams = (family, number, role, node), ngrams(text)
                if role:
                    links += [(node, name) for name in tree.like(grams) if name != node]
                else:
                    tree.add(grams, node)
            yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in links], pa.int64()) for i in (0, 1)], names=["a", "b"])

    return texts.mapInArrow(join, "a long, b long")


def _counts(grams: np.ndarray, frequent: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """How often each of ``grams`` was counted, 0 for those that are not among the frequent ones."""
    listed, counts = frequent
    if not len(listed):
        return np.zeros(len(grams), np.int64)
    at = np.minimum(np.searchsorted(listed, grams), len(listed) - 1)
    return np.where(listed[at] == grams, counts[at], 0)


def leaders(signed: DataFrame) -> DataFrame:
    """node and family: for each node the leader that most of its minimum hashes name.

    Of the nodes with the same hash, the one whose n-grams are the most usual leads:
    edits bring in new n-grams, so this is the text that the others were copied from.
    """
    keys = signed.select("node", "usual", F.posexplode("least").alias("class", "gram")).distinct()
    leaders = keys.groupBy("class", "gram").agg(F.max_by("node", F.struct("usual", "node")).alias("a"), F.count("*").alias("n")).where("n > 1")
    votes = keys.join(leaders, ["class", "gram"]).where("node <> a").groupBy("node", "a").agg(F.count("*").alias("votes"))
    best = votes.where(F.col("votes") >= AGREEING).groupBy("node").agg(F.min_by("a", F.struct(-F.col("votes"), "a")).alias("a"))
    return best.select("node", F.col("a").alias("family"))


def _meetings(rows: tuple[np.ndarray, ...]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Queries (node, family, size) from whole groups of rows with one n-gram.

    Rows (gram, members, family, stray, node, size) are sorted by gram, members and family.
    A node asks each larger family it meets, and its own if it is a stray there.
    """
    gram, members, family, stray, node, size = rows
    new_gram = np.append(True, gram[1:] != gram[:-1])
    new_family = new_gram | np.append(True, family[1:] != family[:-1])
    heads = np.flatnonzero(new_family)
    kind = np.cumsum(new_family) - 1
    several = np.diff(np.append(heads, len(gram)))[kind] > 1
    own = np.flatnonzero(stray & several)
    yield node[own], family[own], size[own]
    last = np.append(np.flatnonzero(new_gram[heads])[1:], len(heads)) - 1  # the last family of each n-gram
    others = last[np.cumsum(new_gram) - 1] - kind
    edges = np.append(0, np.cumsum(others))
    start = 0
    while start < len(gram):
        stop = max(start + 1, int(np.searchsorted(edges, edges[start] + 500_000, "right")) - 1)
        n = others[start:stop]
        who = np.repeat(np.arange(start, stop), n)
        met = heads[kind[who] + 1 + np.arange(len(who)) - np.repeat(edges[start:stop] - edges[start], n)]
        low, high = np.minimum(size[who], size[met]), np.maximum(size[who], size[met])
        fits = (members[met] > 1) | (4 * low >= 3 * high)  # a set's partners have at least 3/4 of its size
        yield node[who[fits]], family[met[fits]], size[who[fits]]
        start = stop


def crossing_queries(docs: DataFrame, parts: DataFrame, families: DataFrame, frequent: Broadcast) -> DataFrame:
    """node and family for all nodes that may be similar to a member of another component in that family.

    Two similar sets share an n-gram within their first quarters in any global order,
    and ``k`` of them if both look ``k - 1`` further; nodes that share fewer with a
    family are left out. ``parts`` has node and root, ``families`` node and family, both
    for nodes that are not alone.
    """

    def first_part(grams: np.ndarray) -> tuple[int, int, np.ndarray]:
        common = _counts(grams, frequent.value) > 0
        ordered, n = np.concatenate([grams[~common], grams[common]]), len(grams)
        return _node(grams), n, ordered[:n - (3 * n + 3) // 4 + 1 + n // FURTHER if n else 0].view(np.int64)

    first = _per_text(docs.select("text"), first_part, "node long, size int, grams array<bigint>",
                      [pa.int64(), pa.int32(), pa.list_(pa.int64())]).where("size > 0").dropDuplicates(["node"])
    placed = families.join(parts, "node", "left").select("node", "family", F.coalesce("root", "node").alias("root"))
    main = placed.groupBy("family", "root").agg(F.count("*").alias("n")).groupBy("family").agg(
        F.max_by("root", F.struct("n", "root")).alias("main"), F.sum("n").cast("int").alias("members"))
    placed = materialize(placed.join(main, "family").select("node", "family", "members", (F.col("root") != F.col("main")).alias("stray")), "placed")
    rows = first.join(placed, "node", "left").select(
        F.explode("grams").alias("gram"), F.coalesce("members", F.lit(1)).alias("members"), F.coalesce("family", "node").alias("family"),
        F.coalesce("stray", F.lit(False)).alias("stray"), "node", "size")
    rows = rows.repartition("gram").sortWithinPartitions("gram", "members", "family")

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in chain(batches, [None]):
            if batch is not None:
                columns = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
                held = columns if held is None else [np.concatenate(x) for x in zip(held, columns)]
            if held is None or not len(held[0]):
                continue
            done = len(held[0]) if batch is None else int(np.searchsorted(held[0], held[0][-1]))  # the last n-gram may go on
            if done:
                for found in _meetings(tuple(h[:done] for h in held)):
                    if len(found[0]):
                        yield pa.RecordBatch.from_arrays(list(map(pa.array, found)), names=["node", "family", "size"])
                held = [h[done:] for h in held]

    met = rows.mapInArrow(meet, "node long, family long, size int").groupBy("node", "family", "size").agg(F.count("*").alias("shared"))
    # The partner may have 3/4 of the node's size, and so look less far.
    return met.where(F.col("shared") > F.floor(F.floor(3 * F.col("size") / 4) / FURTHER)).select("node", "family")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """doc_id, row_key (a digest of the text), n_shingles and component_id for every row of ``docs`` (doc_id, text).

    The component id is the lowest doc_id among all documents reachable by links.
    Texts without words, null ones included, are linked with nothing. Repeated rows
    are copies of each other; other columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    frequent = docs.sparkSession.sparkContext.broadcast(frequent_ngrams(docs))  # at most MOST_FREQUENT longs
    sign = lambda grams: (_node(grams), len(grams), float(_counts(grams, frequent.value).mean()) if len(grams) else 0.0, _class_minima(grams))
    signed = materialize(_per_text(
        docs.select("doc_id", text_key(F.col("text")).alias("row_key"), "text"), sign,
        "node long, n_shingles long, usual double, least array<bigint>", [pa.int64(), pa.int64(), pa.float64(), pa.list_(pa.int64())]), "signatures")
    filled = signed.where("n_shingles > 0")
    nodes = materialize(filled.groupBy("node").agg(F.min(F.struct("doc_id", "row_key")).alias("row")).select("node", "row.*"), "nodes")
    led = leaders(filled)
    heads = led.select(F.col("family").alias("node")).distinct().join(led, "node", "left_anti")
    led = materialize(led.unionByName(heads.withColumn("family", F.col("node"))), "families")  # leaders belong to their own family
    links = materialize(compare(docs, nodes, led, led.select(F.col("family").alias("node"), "family").distinct()), "near-links")
    parts = materialize(connected_components(links), "parts")
    queries = materialize(crossing_queries(docs, parts, led, frequent), "crossing")
    # Families of one node are named after it.
    families = led.unionByName(queries.select("family").distinct().join(led.select("family").distinct(), "family", "left_anti")
                               .select(F.col("family").alias("node"), "family"))
    more = materialize(compare(docs, nodes, families, queries), "crossing-links")
    roots = materialize(connected_components(links.unionByName(more)), "roots") if not more.isEmpty() else parts

    group = F.coalesce("root", "node")
    named = nodes.join(roots, "node", "left").select("node", group.alias("root"), "doc_id")
    lowest = named.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    ids = materialize(named.join(lowest, "root").select("node", "component_id"), "component-ids")
    return signed.join(ids, "node", "left").select(
        "doc_id", "row_key", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))


def _class_minima(grams: np.ndarray) -> np.ndarray:
    """The lowest n-gram hash of each class; classes are the hash's low bits."""
    kinds = grams % np.uint64(CLASSES)
    _, first = np.unique(kinds, return_index=True)  # grams are sorted, so the first of a class is its lowest
    return grams[first].view(np.int64)


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` with one document, the lowest doc_id, for each group of near duplicates.

    Of rows that agree in doc_id and text one stays, whatever their other columns hold.
    """
    found = near_duplicates(docs).groupBy(F.col("doc_id").alias("gone_id"), F.col("row_key").alias("gone_key")).agg(
        F.count("*").alias("copies"), F.min("component_id").alias("stays"))
    found = found.withColumn("is_gone", ~F.col("gone_id").eqNullSafe(F.col("stays"))).where("is_gone OR copies > 1")
    found = materialize(found.select("gone_id", "gone_key", "is_gone"), "near-copies")
    listed, key, gone = KeyFilter(found, found["gone_key"]["a"]), text_key(docs["text"]), found.where("is_gone")
    some = listed.possible(docs, key["a"]).join(gone, docs["doc_id"].eqNullSafe(gone["gone_id"]) & (key == gone["gone_key"]), "left_anti")
    return some.dropDuplicates(["doc_id", "text"]).union(listed.unlisted(docs, key["a"]))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near duplicates among the documents of ``folder``."""
    return near_duplicates(documents(spark, folder)).drop("row_key")
