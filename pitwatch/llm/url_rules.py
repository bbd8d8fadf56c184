"""Allow and block rules for page addresses.

A rule names a host and the start of a path; it fits the host and all its
subdomains. Every address is turned into the (host, path start) pairs a rule
could have. A blocked Bloom filter of the listed pairs lets possible hits
through, and an exact join with the rules removes its false positives.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwatch.llm.common import materialize

#: Filter words of 64 bits for each listed pair, and the most words a filter may have (16 MB).
WORDS_PER_RULE, MAX_WORDS = 0.25, 1 << 21


def host_of(url: Column) -> Column:
    """After the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty for a null or an address without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _filter_bits(key: Column, words: int) -> tuple[Column, Column]:
    """The filter word of a key's hash, and the four bits it sets there."""
    bits = F.lit(0).cast("long")
    for shift in (0, 6, 12, 18):
        bits = bits.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"),
                                              F.shiftrightunsigned(key, shift).bitwiseAND(F.lit(63)).cast("int")))
    return F.pmod(F.shiftrightunsigned(key, 24), F.lit(words)), bits


def bloom_filter(rules: DataFrame) -> np.ndarray:
    """Filter words over the rules' keys. Its size is bounded by MAX_WORDS whatever the number of rules."""
    words = int(min(MAX_WORDS, max(64, rules.count() * WORDS_PER_RULE)))
    word, bits = _filter_bits(F.col("key"), words)
    table = np.zeros(words, dtype=np.int64)
    for row in rules.groupBy(word.alias("word")).agg(F.bit_or(bits).alias("bits")).toLocalIterator():
        table[row["word"]] = row["bits"]
    return table


def _passes(table: np.ndarray):
    @F.pandas_udf("boolean")
    def passes(word: pd.Series, bits: pd.Series) -> pd.Series:
        bits = bits.to_numpy()
        return pd.Series((table[word.to_numpy()] & bits) == bits)

    return passes


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """page_id, host, path, rule and verdict for every row of ``pages`` (page_id, url).

    ``rules`` has host, path and verdict. Of the rules that fit, the longest
    (host and path together, then the longer host) decides; of rules listed twice
    with different verdicts, ``block`` does. Without a rule, ``rule`` is null and
    the verdict is ``default``. Nulls in rules are ignored; repeated pages keep
    their rows; other columns of ``pages`` are ignored.
    """
    rules = rules.where(F.col("host").isNotNull() & F.col("path").isNotNull()).groupBy("host", "path").agg(
        F.max("verdict").alias("verdict")).withColumn("key", F.xxhash64("host", "path"))
    rules = materialize(rules, "url-rules")
    lengths = [r[0] for r in rules.select(F.length("path")).distinct().collect()]  # at most the longest path's length
    table = bloom_filter(rules)
    judged = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))

    labels = F.split("host", r"\.")
    hosts = F.transform(F.sequence(F.lit(1), F.size(labels)),
                        lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    starts = F.filter(F.array(*(F.when(F.length("path") >= n, F.substring("path", 1, n)) for n in lengths)),
                      lambda x: x.isNotNull()) if lengths else F.array().cast("array<string>")
    urls = judged.where("host <> ''").select("host", "path").distinct()
    pairs = (urls.withColumn("rule_host", F.explode(hosts)).withColumn("rule_path", F.explode(starts))
             .withColumn("key", F.xxhash64("rule_host", "rule_path")))
    hits = pairs.where(_passes(table)(*_filter_bits(F.col("key"), len(table)))).drop("key")
    listed = rules.select(F.col("host").alias("rule_host"), F.col("path").alias("rule_path"), "verdict")
    size = F.struct(F.length("rule_host") + F.length("rule_path"), F.length("rule_host"))
    found = hits.join(listed, ["rule_host", "rule_path"]).groupBy("host", "path").agg(
        F.max_by(F.struct(F.concat("rule_host", "rule_path").alias("rule"), "verdict"), size).alias("best"))
    found = materialize(found, "url-verdicts")
    return judged.join(found, ["host", "path"], "left").select(
        "page_id", "host", "path", F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"))
