"""A table that loads, compaction and readers share.

Its data are folders of Parquet files, one for each write and day. A numbered list names the
folders that count; the latest list is the table. A write adds its folders first and commits
a new list last, so readers never see half a write, a failed run leaves no trace in the
table, and compaction changes files but no row. Folders that no list names any more are
kept for readers that still use an older list.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from pitwatch.sources.storage import path_exists


class ListedTable:
    """The table at ``root`` with columns ``schema`` (a DDL string), kept apart by the date column ``day``."""

    def __init__(self, spark: SparkSession, root: str, schema: str, day: str):
        self.spark, self.root, self.schema, self.day = spark, root.rstrip("/"), schema, day

    def _path(self, name: str):
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), path

    def _names(self, folder: str) -> list[str]:
        if not path_exists(self.spark, f"{self.root}/{folder}"):
            return []
        fs, path = self._path(folder)
        return sorted(s.getPath().getName() for s in fs.listStatus(path))

    def current(self) -> tuple[int, list[str]]:
        """The number of the latest list, 0 before the first, and the folders that it names."""
        numbers = [int(n) for n in self._names("lists") if n.isdigit()]
        if not numbers:
            return 0, []
        return max(numbers), [r.value for r in self.spark.read.text(f"{self.root}/lists/{max(numbers):08d}").collect() if r.value]

    def _commit(self, number: int, folders: list[str]) -> None:
        fs, draft = self._path(f"lists/.draft-{uuid.uuid4().hex}")
        out = fs.create(draft, False)
        out.write(bytearray("\n".join(folders).encode()))
        out.close()
        _, final = self._path(f"lists/{number:08d}")
        if fs.exists(final) or not fs.rename(draft, final):
            raise RuntimeError(f"another run has changed {self.root}; run again")

    def _write(self, rows: DataFrame) -> list[str]:
        run = f"run={uuid.uuid4().hex}"
        rows.hint("rebalance", self.day).write.partitionBy(self.day).parquet(f"{self.root}/data/{run}")
        return [f"{run}/{name}" for name in self._names(f"data/{run}") if "=" in name]

    def _load(self, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", f"{self.root}/data")
        return reader.parquet(*(f"{self.root}/data/{f}" for f in folders)).select(*self.spark.createDataFrame([], self.schema).columns)

    def read(self) -> DataFrame:
        """The rows of the table as it is now."""
        return self._load(self.current()[1])

    def append(self, rows: DataFrame) -> None:
        number, folders = self.current()
        self._commit(number + 1, folders + self._write(rows))

    def replace_days(self, rows: DataFrame) -> None:
        """Put ``rows`` in the place of all rows of the same days; other days are not touched."""
        number, folders = self.current()
        new = self._write(rows)
        days = {f.partition("/")[2] for f in new}
        self._commit(number + 1, [f for f in folders if f.partition("/")[2] not in days] + new)

    def days(self, rows: DataFrame) -> DataFrame:
        """The table's rows of the days that occur in ``rows``; other folders are not read."""
        days = {f"{self.day}={r[0]}" for r in rows.select(self.day).distinct().collect()}
        return self._load([f for f in self.current()[1] if f.partition("/")[2] in days])

    def compact(self) -> int:
        """Merge the files of every day that several runs have written; returns the number of such days."""
        number, folders = self.current()
        by_day: dict[str, list[str]] = {}
        for f in folders:
            by_day.setdefault(f.partition("/")[2], []).append(f)
        split = [f for parts in by_day.values() if len(parts) > 1 for f in parts]
        if split:
            self._commit(number + 1, [f for f in folders if f not in set(split)] + self._write(self._load(split)))
        return sum(len(parts) > 1 for parts in by_day.values())
