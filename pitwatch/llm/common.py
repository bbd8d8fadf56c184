"""Helpers shared by the text operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwatch.session import run_dir

#: Separators between words: the ASCII white space characters.
SPACES = r"[\x20\x09-\x0D]+"
#: Rows that a key filter has at most; each holds the marks of 64 places.
FILTER_ROWS = 1 << 20


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` table of ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the cluster's shared folder and read it back.

    The copy cuts lineage, survives lost executors, and has a known size, so
    the planner broadcasts it only when it is small.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the calling job wrote itself and no longer needs."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(place, True)


def text_key(*columns: Column) -> Column:
    """A 128-bit digest of the columns' values, as a struct of two longs; nulls have digests too."""
    nulls = [F.isnull(c) for c in columns]
    return F.struct(F.xxhash64(F.lit(1), *columns, *nulls).alias("a"),
                    F.xxhash64(F.lit(2), *columns, *nulls).alias("b"))


class KeyFilter:
    """Tells most rows that a list of keys lacks from those it holds, without a shuffle of the rows.

    Each key marks one of 64 * FILTER_ROWS places. The marks are broadcast, and their size
    is bounded whatever the number of keys; a very long list only lets more rows through.
    """

    def __init__(self, keys: DataFrame, key: Column):
        place, bit = self._mark(key)
        self.marks = materialize(keys.select(place.alias("place"), bit.alias("bit")).groupBy("place").agg(F.bit_or("bit").alias("bits")), "key-filter")

    @staticmethod
    def _mark(key: Column) -> tuple[Column, Column]:
        place = F.pmod(key, F.lit(64 * FILTER_ROWS))
        return F.shiftright(place, 6), F.call_function("shiftleft", F.lit(1).cast("long"), place.bitwiseAND(63).cast("int"))

    def _join(self, rows: DataFrame, key: Column, how: str) -> DataFrame:
        place, bit = self._mark(key)
        return rows.join(F.broadcast(self.marks), (place == self.marks["place"]) & (self.marks["bits"].bitwiseAND(bit) != 0), how)

    def possible(self, rows: DataFrame, key: Column) -> DataFrame:
        """All rows whose key is listed, and a few others."""
        return self._join(rows, key, "left_semi")

    def unlisted(self, rows: DataFrame, key: Column) -> DataFrame:
        """The other rows; none of their keys is listed."""
        return self._join(rows, key, "left_anti")
