"""Paths in the lake: existence checks and versioned (copy-on-write) tables.

A versioned table lives under one root as ``v=<n>/`` folders. A new version
is written next to the current one and becomes current only once its writer
has committed (Spark writes ``_SUCCESS`` last), so readers never see a
partial write and a failed job leaves the current version untouched.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from pitwatch.session import run_dir


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with the scheme of its storage."""
    fs, p = _fs(spark, path)
    return str(fs.makeQualified(p).toString())


def stored_bytes(spark: SparkSession, path: str) -> int:
    """The size of the file or folder at ``path``; 0 if there is none."""
    fs, p = _fs(spark, path)
    return int(fs.getContentSummary(p).getLength()) if fs.exists(p) else 0


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is an existing folder; a pattern that names nothing itself is not."""
    if set(path) & set("*?[{"):
        return False
    fs, p = _fs(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())


def read_or_none(spark: SparkSession, path: str, fmt: str = "parquet", schema=None,
                 **options: str) -> DataFrame | None:
    """The table at ``path``, or None only when the path does not exist; other errors raise."""
    reader = spark.read.format(fmt).options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    try:
        return reader.load(path)
    except AnalysisException as e:
        if e.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def read_parquet_or_none(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """The Parquet table at ``path``, or None only when the path does not exist."""
    return read_or_none(spark, path, "parquet", schema)


def stored(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` written out and read back, so that several steps use them without repeating the work before."""
    path = run_dir(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def committed_versions(spark: SparkSession, root: str) -> list[int]:
    """Version numbers under ``root`` whose write has committed."""
    if not path_exists(spark, root):
        return []
    fs, p = _fs(spark, root)
    out = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("v="):
            if fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                out.append(int(name[2:]))
    return sorted(out)


def current_path(spark: SparkSession, root: str) -> str | None:
    versions = committed_versions(spark, root)
    return f"{root}/v={versions[-1]}" if versions else None


def read_current(spark: SparkSession, root: str, schema=None) -> DataFrame | None:
    path = current_path(spark, root)
    return None if path is None else read_parquet_or_none(spark, path, schema)


def write_next_version(df: DataFrame, root: str, partition_by: list[str] | None = None,
                       max_records_per_file: int | None = None) -> str:
    """Write ``df`` as the next version under ``root`` and return its path."""
    spark = df.sparkSession
    versions = committed_versions(spark, root)
    if path_exists(spark, root):
        fs, p = _fs(spark, root)
        taken = [int(s.getPath().getName()[2:]) for s in fs.listStatus(p) if s.getPath().getName().startswith("v=")]
        versions = sorted(set(versions) | set(taken))
    path = f"{root}/v={(versions[-1] + 1) if versions else 0}"
    writer = df.write.mode("errorifexists")
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", max_records_per_file)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path
