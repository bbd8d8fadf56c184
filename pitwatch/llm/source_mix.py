"""Mixing sources to target weights by capped water-filling.

Every source has a weight and a size in words. The mix is shared out by weight, but no
source is repeated more than a set number of times: sources that reach this cap are
clamped, and what they cannot take is shared again among the others by weight, until no
target is above its cap. A source then gives whole repetitions of all its documents and,
in a seeded order, one more of as many documents as its target still needs; the last of
these is taken in part, so that a source misses its target by less than one word.

Everything is a DataFrame expression. Documents are never sorted or shuffled by source:
they fall into ``DRAWERS`` drawers by a seeded hash, sums by source and drawer show in which
drawer a target is reached, and only the documents of that drawer are put in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwatch.llm.common import documents, materialize

WORD = r"[^\x20\x09-\x0D]+"
#: Weights of the sources by code point, null last, over and over.
WEIGHTS = (5, 2, 1)
#: Size of the mix as a share of all words, and how often a source may be repeated at most.
MIX_SHARE, MOST_EPOCHS = 1.5, 2.0
SEED = 7
DRAWERS = 4096


def n_words(text: Column) -> Column:
    """Words of a text; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def _ticket(seed: int) -> Column:
    """The place of a document in the seeded order of its source."""
    return F.xxhash64(F.lit(seed), F.col("doc_id"))


def _drawer(ticket: Column) -> Column:
    return F.pmod(ticket, F.lit(DRAWERS))


def ranked(sources: DataFrame) -> DataFrame:
    """Add ``rank``, the number of sources before each one by code point; a null source comes last.

    Sources are dealt out by ranges of names, so no task sees more than its range.
    """
    by_name = F.col("source").asc_nulls_last()
    ranges = materialize(sources.repartitionByRange(by_name).withColumn("part", F.spark_partition_id()), "source-ranges")
    before = ranges.groupBy("part").agg(F.count("*").alias("n")).select("part", F.coalesce(
        F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))
    place = F.row_number().over(Window.partitionBy("part").orderBy(by_name)) - 1
    return ranges.withColumn("place", place).join(before, "part").withColumn("rank", F.col("before") + F.col("place")).drop("part", "place", "before")


def water_fill(sources: DataFrame, total: float, most_epochs: float = MOST_EPOCHS) -> DataFrame:
    """Add ``target`` to ``sources`` (source, source_size, weight), sharing ``total`` words by weight.

    The level is the words for each unit of weight. It rises with every source that is
    clamped, until none is clamped anew; only sums reach the driver. If all sources are
    clamped, the targets add up to less than ``total``.
    """
    cap, level, clamped = F.col("source_size") * most_epochs, 0.0, None
    while True:
        full = cap <= F.col("weight") * level
        state = sources.agg(F.count_if(full).alias("n"), F.sum(F.when(full, cap)).alias("taken"),
                            F.sum(F.when(~full, F.col("weight").cast("double"))).alias("weight")).first()
        if state["n"] == clamped or not state["weight"]:
            break
        clamped, level = state["n"], (total - (state["taken"] or 0.0)) / state["weight"]
    return sources.withColumn("target", F.when(full, cap).otherwise(F.col("weight") * level))


def _shares(sums: DataFrame, targets: DataFrame) -> DataFrame:
    """By source: its target, whole repetitions, the drawer in which the rest ends, and the words taken there."""
    needed = targets.withColumn("epochs", F.coalesce(F.floor(F.try_divide("target", F.col("source_size").cast("double"))), F.lit(0)))
    needed = needed.withColumn("rest", F.round(F.col("target") - F.col("epochs") * F.col("source_size")).cast("long"))
    by_drawer = Window.partitionBy("source").orderBy("drawer").rowsBetween(Window.unboundedPreceding, -1)
    running = sums.withColumn("before", F.coalesce(F.sum("size").over(by_drawer), F.lit(0)))
    needed = needed.withColumnRenamed("source", "of")
    ends = (running.join(needed.select("of", "rest"), F.col("source").eqNullSafe(F.col("of")))
            .where("before <= rest and rest < before + size")
            .select(F.col("source").alias("in"), F.col("drawer").alias("last_drawer"), (F.col("rest") - F.col("before")).alias("last_words")))
    return (needed.join(ends, F.col("of").eqNullSafe(F.col("in")), "left")
            .select("of", "source_size", "target", "epochs", F.coalesce("last_drawer", F.lit(DRAWERS)).alias("last_drawer"), "last_words"))


def mix(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, mix_share: float = MIX_SHARE,
        most_epochs: float = MOST_EPOCHS, seed: int = SEED) -> DataFrame:
    """All rows of ``docs`` (doc_id, text, source, ...) with size, source_size, target and taken.

    ``taken`` counts the words that the mix takes of a document, repetitions included.
    Null texts have no words; null sources form a source of their own; repeated rows are
    documents of their own; an empty table gives an empty result. Columns of ``docs`` that
    have the name of an added one are replaced.
    """
    added = ("size", "source_size", "target", "taken")
    rows = docs.select(F.struct(*(c for c in docs.columns if c not in added)).alias("doc"), F.col("source"),
                       n_words(F.col("text")).alias("size"), _ticket(seed).alias("ticket"))
    rows = rows.withColumn("drawer", _drawer(F.col("ticket")))
    sums = materialize(rows.groupBy("source", "drawer").agg(F.sum("size").alias("size")), "source-drawers")
    sources = ranked(sums.groupBy("source").agg(F.sum("size").alias("source_size")))
    weight = F.get(F.array(*map(F.lit, weights)), F.pmod("rank", F.lit(len(weights))).cast("int"))
    sources = materialize(sources.withColumn("weight", weight), "weighted-sources")
    total = (sources.agg(F.sum("source_size")).first()[0] or 0) * mix_share
    shares = materialize(_shares(sums, water_fill(sources, total, most_epochs)), "source-shares")

    dealt = rows.join(shares, F.col("source").eqNullSafe(F.col("of")))
    settled = dealt.where("drawer <> last_drawer").withColumn("more", F.when(F.col("drawer") < F.col("last_drawer"), F.col("size")).otherwise(0))
    order = Window.partitionBy("source").orderBy("ticket", "doc.doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    left = F.col("last_words") - F.coalesce(F.sum("size").over(order), F.lit(0))
    last = dealt.where("drawer = last_drawer").withColumn("more", F.greatest(F.lit(0), F.least("size", left)))
    return settled.unionByName(last).select(
        "doc.*", "size", "source_size", "target", (F.col("epochs") * F.col("size") + F.col("more")).cast("long").alias("taken"))


def repetitions(mixed: DataFrame) -> DataFrame:
    """The texts of the mix: each row of ``mixed`` as often as it is taken, numbered from 1 by ``repetition``.

    A last repetition that is taken in part has the first words of its text, joined by spaces.
    """
    part = F.pmod("taken", "size")
    times = F.when(F.col("taken") > 0, F.sequence(F.lit(1), F.ceil(F.col("taken") / F.col("size")).cast("int")))
    cut = F.array_join(F.slice(F.regexp_extract_all("text", F.lit(WORD), F.lit(0)), F.lit(1), part.cast("int")), " ")
    return mixed.withColumn("repetition", F.explode(times)).withColumn(
        "text", F.when(F.col("repetition") * F.col("size") > F.col("taken"), cut).otherwise(F.col("text")))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document the mix takes."""
    return mix(documents(spark, folder).select("doc_id", "text", "source")).select("doc_id", "size", "source_size", "target", "taken")
