"""From raw documents to packed training sequences.

Each stage takes (spark, docs, folder) and works on all that the stage before it
kept. ``run`` writes every stage's result to the shared folder and reads it back,
so a lost executor repeats one stage's tasks at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwatch.llm.common import documents, materialize
from pitwatch.llm.line_chunks import remove_repeated_chunks
from pitwatch.llm.ngram_join import keep_one_of_each
from pitwatch.llm.packing import pack_documents
from pitwatch.llm.quality import keep_good
from pitwatch.llm.repeated_spans import texts_without_repeats


#: Passages of fifty words have at least about 250 bytes; with this window they are found wherever they start.
PASSAGE_BYTES = 200


def _refreshed(docs: DataFrame) -> DataFrame:
    """Set n_chars anew and leave out documents that have no word left."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).where(
        F.col("text").rlike(r"[^\x20\x09-\x0D]"))


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that the quality rules reject."""
    return keep_good(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of several lines that stand in an earlier place as well."""
    return _refreshed(remove_repeated_chunks(docs, count=None))


def near_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return keep_one_of_each(docs)


def span_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut long strings that stand in an earlier place as well."""
    return _refreshed(texts_without_repeats(docs, first_stays=True, window=PASSAGE_BYTES))


def packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenize what is left and pack it into sequences."""
    return pack_documents(docs)


STAGES = [("quality_rules", quality_rules), ("line_dedup", line_dedup), ("near_dedup", near_dedup),
          ("span_dedup", span_dedup), ("packing", packing)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    docs = documents(spark, folder)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name)
    return docs
