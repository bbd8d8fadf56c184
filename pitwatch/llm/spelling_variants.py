"""Grouping spelling variants with a relational trie.

The words of the corpus form a trie, stored as a table of edges (node, letter, child).
States (word, position, node, edits) are joined to it level by level: a letter that matches
moves a state on, and a state without an edit may also replace the letter or take one in.
A state with one edit that ends on another word makes the two neighbours.

* Two words that differ in one place agree in their first half or in their last half. So
  every word starts half-way down the trie of the words and half-way down the trie of the
  words read backwards. No state stands at the crowded nodes near the root.
* Nodes above a single word are cut off: a state that comes to one is settled by comparing
  the two words. The frontier therefore ends at the deepest fork, not at the longest word.
* Nodes are named by a hash of the letters above them. A clash could only add comparisons,
  as every pair of neighbours is compared letter by letter.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwatch.llm.common import documents, materialize
from pitwatch.session import run_dir

#: Letters of a word; a run of them is as long as it can be.
LETTERS = r"[A-Za-zÀ-ÿ]"
MIN_LETTERS, MIN_COUNT = 6, 5
#: A word's form is at least so many times as frequent as the word.
FORM_RATIO = 5
#: One in so many places of a word loses a letter, to plant misspellings.
SLIP_EVERY = 199

#: Stands for the end of a word among the letters of the trie; no letter has a lower code.
_END = "."
_PRIME, _BASE = (1 << 61) - 1, 1_000_003
_STEPS = "id long, backward boolean, depth int, node long, letter string, child long, word string"
_LEVEL = "word string, backward boolean, position int, node long, edits int, other string"


def with_slips(doc_id: Column, run: Column) -> Column:
    """``run`` without one letter in about one of ``SLIP_EVERY`` (document, run) pairs, chosen by a hash of both."""
    mark = F.crc32(F.concat(doc_id.cast("string"), F.lit(":"), run).cast("binary"))
    at = F.pmod(mark, F.length(run)).cast("int")
    cut = F.concat(F.substring(run, F.lit(1), at), F.substring(run, at + 2, F.length(run)))
    return F.when(mark % SLIP_EVERY == 0, cut).otherwise(run)


def word_counts(docs: DataFrame) -> DataFrame:
    """word and n for every run of ``MIN_LETTERS`` letters or more in ``docs`` (doc_id, text) that occurs often enough.

    Only A to Z are lower-cased. Null texts have no words; repeated rows count again.
    """
    runs = docs.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(f"{LETTERS}{{{MIN_LETTERS},}}"), F.lit(0))).alias("run"))
    lower = F.translate("run", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return (runs.select(with_slips(F.col("doc_id"), lower).alias("word")).where(F.length("word") >= MIN_LETTERS)
            .groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= MIN_COUNT))


def _trie_steps(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The lower steps of every word down both tries, and a row without a letter for the node where it starts.

    Words one letter shorter start one step higher, so the steps begin there. The last step
    has the letter ``_END``. Only the rows of the starts hold the word itself.
    """
    for batch in batches:
        rows = []
        for word in batch["word"]:
            size, name = len(word), None
            for backward in (False, True):
                letters, half = word[::-1] if backward else word, (size + backward) // 2
                nodes = list(accumulate(map(ord, letters), lambda h, c: (h * _BASE + c) % _PRIME, initial=1 + backward))
                name = name or nodes[-1]
                rows.append((name, backward, half, nodes[half], None, 0, letters))
                rows.extend((name, backward, i, nodes[i], letters[i], nodes[i + 1], None) for i in range((size - 1 + backward) // 2, size))
                rows.append((name, backward, size, nodes[size], _END, 0, None))
        yield pd.DataFrame(rows, columns=["id", "backward", "depth", "node", "letter", "child", "word"])


def _forks(steps: DataFrame) -> DataFrame:
    """Every node with more than one word below it: depth, node and its branches.

    A branch has its letter and child, and the word below it if there is only one; else the
    child is a fork as well, and ``after`` has the letters of its own branches. There are as
    many branches as letters at most.
    """
    edges = steps.where("letter is not null").groupBy("backward", "depth", "node", "letter", "child").agg(
        F.count("*").alias("n"), F.min("id").alias("only"))
    edges = materialize(edges, "trie-edges")
    words = steps.where("word is not null and not backward").select(F.col("id").alias("only"), F.col("word").alias("other"))
    other = F.when(F.col("backward"), F.reverse("other")).otherwise(F.col("other"))
    after = edges.groupBy(F.col("node").alias("child")).agg(F.array_join(F.collect_list("letter"), "").alias("after"))
    branches = edges.where("n = 1").join(words, "only").withColumn("other", other).unionByName(
        edges.where("n > 1").join(after, "child"), allowMissingColumns=True)
    return (branches.groupBy("depth", "node")
            .agg(F.sum("n").alias("n"), F.collect_list(F.struct("letter", "child", "after", "other")).alias("branches"))
            .where("n > 1").drop("n"))


def _advance(states: DataFrame, forks: DataFrame) -> DataFrame:
    """The states one level further down; where ``other`` is set, a row is a pair of neighbours instead.

    Of two neighbours of one length the lower one finds the other; else the shorter one does.
    """
    position, edits, letter, other = F.col("position"), F.col("edits"), F.col("branch.letter"), F.col("branch.other")
    at = lambda step: F.substring(F.concat("word", F.lit(_END)), position + step, F.lit(1))
    reached = (states.join(forks, "node").select("word", "backward", "position", "edits", F.explode("branches").alias("branch"))
               .withColumn("next", at(1)).where((letter == F.col("next")) | (edits == 0)))

    def move(by: int, edit: Column, to: Column) -> Column:
        return F.struct((position + by).alias("position"), F.col("branch.child").alias("node"), edit.alias("edits"), to.alias("other"))

    def moves_if(fits: Column, by: int, edit: Column) -> Column:
        # A state goes on only where its next letter does.
        goes_on = F.instr(F.col("branch.after"), at(by + 1)) > 0
        return F.when(fits & goes_on, F.array(move(by, edit, F.lit(None).cast("string")))).otherwise(F.array())

    later = (F.length(other) > F.length("word")) | ((F.length(other) == F.length("word")) & (other > F.col("word")))
    pair = F.when(later & (F.levenshtein("word", other, 1) == 1), F.array(move(0, edits, other))).otherwise(F.array())
    # A letter taken in before an equal one could as well be taken in after it, so only unequal ones count.
    moves = F.when(letter == F.col("next"), moves_if(F.lit(True), 1, edits)).otherwise(F.concat(
        moves_if((letter > F.col("next")) & (F.col("next") != _END), 1, F.lit(1)), moves_if(F.lit(True), 0, F.lit(1))))
    return (reached.select("word", "backward", F.explode(F.when(other.isNull(), moves).otherwise(pair)).alias("to"))
            .select("word", "backward", "to.*"))


def neighbours(words: DataFrame) -> DataFrame:
    """word and other for all pairs of ``words`` (word, each once) that differ by one letter added, left out or replaced.

    Every pair is listed both ways round. The levels are those at which words still part, so
    a pair of very long words that part only near their ends takes many small levels.
    """
    spark, folder = words.sparkSession, run_dir(words.sparkSession, "trie-levels")
    steps = materialize(words.select("word").mapInPandas(_trie_steps, _STEPS), "trie-steps")
    forks = materialize(_forks(steps), "trie-forks")
    starts = steps.where("word is not null").withColumn("edits", F.lit(0)).withColumnRenamed("depth", "position")
    states = None
    for (depth,) in sorted(forks.select("depth").distinct().collect()):
        here = starts.where(F.col("position") == depth).select("word", "backward", "position", "node", "edits")
        states = here if states is None else here.unionByName(states)
        _advance(states, forks.where(F.col("depth") == depth).drop("depth")).write.parquet(f"{folder}/depth={depth}")
        states = spark.read.schema(_LEVEL).parquet(f"{folder}/depth={depth}").where("other is null").drop("other")
    if states is None:
        return words.select("word", F.col("word").alias("other")).limit(0)
    forward = lambda name: F.when(F.col("backward"), F.reverse(name)).otherwise(F.col(name))
    found = spark.read.schema(_LEVEL).parquet(folder).where("other is not null")
    found = found.select(forward("word").alias("word"), forward("other").alias("other")).distinct()
    return found.unionByName(found.select(F.col("other").alias("word"), F.col("word").alias("other")))


def roots(forms: DataFrame) -> DataFrame:
    """word and root: the end of the chain of forms that starts at each word of ``forms`` (word, form).

    Every round doubles the length of the chains that are followed. Chains must not run in circles.
    """
    links = materialize(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        jumped = materialize(links.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "forms")
        if not jumped.where("moved").head(1):
            return jumped.drop("moved")
        links = jumped.drop("moved")


def variants(counts: DataFrame) -> DataFrame:
    """For every word of ``counts`` (word, n): form, root, n_near and form_n.

    The form is the most frequent neighbour (of several the first by code point), if it is
    ``FORM_RATIO`` times as frequent as the word. The root is the last of the word's chain of
    forms, or the word itself. An empty table gives an empty result.
    """
    counts = materialize(counts.select("word", "n"), "word-counts")
    others = counts.select(F.col("word").alias("other"), F.col("n").alias("other_n"))
    best = F.min(F.struct((-F.col("other_n")).alias("n"), F.col("other").alias("word"))).alias("best")
    near = neighbours(counts).join(others, "other").groupBy("word").agg(F.count("*").alias("n_near"), best)
    judged = counts.join(near, "word", "left").withColumn("is_form", -F.col("best.n") >= FORM_RATIO * F.col("n"))
    judged = materialize(judged.select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(F.col("is_form"), F.col("best.word")).alias("form"),
        F.when(F.col("is_form"), -F.col("best.n")).alias("form_n")), "word-forms")
    ends = roots(judged.where("form is not null"))
    return judged.join(ends, "word", "left").withColumn("root", F.coalesce("root", "word"))


def document_variants(spark: SparkSession, folder: str) -> DataFrame:
    """The words of all documents with the frequent spelling that each is a variant of."""
    return variants(word_counts(documents(spark, folder))).select("word", "form", "root", "n", "n_near", "form_n")
