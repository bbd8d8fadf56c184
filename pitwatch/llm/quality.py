"""Quality rules whose cutoffs come from the corpus itself.

Each document gets counts of words, symbols and repetition. A few fixed base
rules reject texts that are too short or mostly repeated. For the rest, every
(language, source) group has its own cutoffs, read from mergeable quantile
sketches of that group's documents and joined back. Everything is a DataFrame
expression: one pass over the texts, then joins on counts only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwatch.llm.common import SPACES, documents, materialize, text_key

WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

#: The shares with cutoffs: what is counted, what it is a share of, and the stray items that are forgiven.
SHARES = {"symbol_share": ("n_symbols", "word_chars", 1), "dup_line_share": ("n_dup_lines", "n_lines", 1), "chars_per_word": ("word_chars", "n_words", 0)}
#: A cutoff lies this many times the distance between the quartiles above the median.
SPREAD = 8.0
#: Groups with fewer documents are too small for cutoffs of their own.
MIN_GROUP = 50


def _repeated_words(hashes: Column, ordered: Column, places: Column) -> tuple[Column, Column, Column]:
    """The three steps from window hashes to the number of words inside repeated windows."""
    pairs = F.when(F.size(F.array_distinct(hashes)) < F.size(hashes),
                   F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i")))))
    same = lambda pair, i: pair["h"] == F.get(ordered, i)["h"]
    repeated = F.sort_array(F.transform(
        F.filter(ordered, lambda p, i: F.coalesce(same(p, i - 1), F.lit(False)) | F.coalesce(same(p, i + 1), F.lit(False))),
        lambda p: p["i"]))
    covered = F.aggregate(
        F.transform(places, lambda p, i: F.least(F.lit(WINDOW), F.coalesce(F.get(places, i + 1) - p, F.lit(WINDOW)))),
        F.lit(0).cast("long"), lambda total, n: total + n)
    return pairs, repeated, F.coalesce(covered, F.lit(0).cast("long"))


def text_counts(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, lang, source, a digest of the row, and the counts the rules use.

    A null text has no words. Windows are compared by 64-bit hashes.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    base = docs.select("doc_id", "lang", "source", text.alias("text"),
                       text_key(F.col("text"), F.col("lang"), F.col("source")).alias("row_key"))
    base = base.withColumn("words", F.array_remove(F.split("text", SPACES), ""))
    base = base.withColumn("lines", F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")))
    base = base.select(
        "doc_id", "lang", "source", "row_key",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.length("text") - F.length(F.regexp_replace("text", r"[#*$%&|<>]", ""))).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.size("lines").alias("n_lines"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("word_hashes"))
    starts = F.when(F.col("n_words") >= WINDOW, F.sequence(F.lit(1), (F.col("n_words") - WINDOW + 1).cast("int")))
    base = base.withColumn("windows", F.coalesce(
        F.transform(starts, lambda i: F.xxhash64(F.slice("word_hashes", i, F.lit(WINDOW)))), F.array().cast("array<bigint>")))
    pairs, repeated, covered = _repeated_words(F.col("windows"), F.col("ordered"), F.col("places"))
    return (base.withColumn("ordered", pairs).withColumn("places", repeated).withColumn("n_repeat_words", covered)
            .drop("word_hashes", "windows", "ordered", "places"))


def base_failed() -> Column:
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))


def _with_cutoffs(sketches: DataFrame) -> DataFrame:
    """Replace each sketch by the highest accepted value of its share."""
    at = lambda name, q: F.kll_sketch_get_quantile_double(F.col(name), F.lit(q))
    return sketches.select(*(c for c in sketches.columns if c not in SHARES), *(
        F.when(F.col("n") > 0, at(name, 0.5) + SPREAD * (at(name, 0.75) - at(name, 0.25))).alias(f"max_{name}") for name in SHARES))


def group_cutoffs(counts: DataFrame) -> DataFrame:
    """One row per (lang, source): the highest accepted value of each share.

    Documents that fail the base rules do not count, and up to a quarter of the others may be
    junk without setting a cutoff. Most texts have no symbols or repeated lines at all, so one
    more is counted in each: what is usual then depends on the length of the group's texts, and
    quartiles differ. Sketches merge, so a group that holds most of the corpus is summed up in
    every task before anything is shuffled. A small group has the cutoffs of its language, or
    those of all documents if that is small too.
    """
    share = lambda part, whole, stray: (F.col(part) + stray).cast("double") / (F.col(whole) + stray)
    sketches = materialize(counts.where(~base_failed()).groupBy("lang", "source").agg(
        F.count("*").alias("n"), *(F.kll_sketch_agg_double(share(*parts)).alias(name) for name, parts in SHARES.items())), "quality-sketches")
    merged = [F.sum("n").alias("n"), *(F.kll_merge_agg_double(name).alias(name) for name in SHARES)]
    every = _with_cutoffs(sketches.agg(*merged)).first()
    own = _with_cutoffs(sketches)
    of_lang = _with_cutoffs(sketches.groupBy("lang").agg(*merged)).select(
        F.col("lang").alias("in_lang"), F.struct("n", *(f"max_{name}" for name in SHARES)).alias("wide"))
    return own.join(of_lang, own["lang"].eqNullSafe(of_lang["in_lang"]), "left").select("lang", "source", *(
        F.when(F.col("n") >= MIN_GROUP, F.col(c)).when(F.col("wide.n") >= MIN_GROUP, F.col("wide")[c]).otherwise(F.lit(every[c])).alias(c)
        for c in (f"max_{name}" for name in SHARES)))


def judge(docs: DataFrame) -> DataFrame:
    """Counts, ``base_failed`` and ``kept`` for every row of ``docs`` (doc_id, text, lang, source).

    Null languages and sources form groups of their own; an empty table gives an
    empty result; repeated rows are judged alike; other columns are ignored.
    """
    counts = materialize(text_counts(docs), "text-counts")
    cutoffs = materialize(group_cutoffs(counts), "quality-cutoffs")
    joined = counts.join(cutoffs, counts["lang"].eqNullSafe(cutoffs["lang"])
                         & counts["source"].eqNullSafe(cutoffs["source"]), "left").drop(cutoffs["lang"], cutoffs["source"])
    normal = F.lit(True)
    for name, (part, whole, stray) in SHARES.items():
        normal = normal & (F.col(part) - stray <= F.col(f"max_{name}") * F.col(whole))
    return (joined.withColumn("base_failed", base_failed())
            .withColumn("kept", ~F.col("base_failed") & F.coalesce(normal, F.lit(True))))


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass, with all their columns."""
    bad = judge(docs).where(~F.col("kept")).select(
        F.col("doc_id").alias("bad_id"), F.col("row_key").alias("bad_key")).distinct()
    bad = materialize(bad, "rejected-documents")
    key = text_key(docs["text"], docs["lang"], docs["source"])
    return docs.join(bad, docs["doc_id"].eqNullSafe(bad["bad_id"]) & (key == bad["bad_key"]), "left_anti")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict and counts for every document."""
    return judge(documents(spark, folder)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
