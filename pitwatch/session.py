"""Session settings and shared storage locations.

Every timestamp in the lake is a UTC instant, and wall-clock conversions name
their zone explicitly, so jobs pin the session zone to UTC. Jobs that write
intermediate or output tables put them under the cluster's shared checkpoint
folder (``spark.checkpoint.dir``), which survives the loss of any executor.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

DENVER = "America/Denver"
#: What a task reads from Parquet files.
TASK_BYTES = 16 * 1024 * 1024
#: What a task reads from a shuffle of merged partitions. It sorts or hashes these rows, often several times over.
MERGED_BYTES = 4 * 1024 * 1024
#: Bytes of the largest table for each partition of a shuffle, before small ones are merged.
SHUFFLED_BYTES = 4 * 1024 * 1024


def use_utc(spark: SparkSession) -> None:
    """Pin the session zone to UTC so dates and renderings do not depend on the host."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def keep_tasks_small(spark: SparkSession, table_bytes: int) -> None:
    """Let tasks grow in number, not in size, with a table of ``table_bytes``.

    A reading takes some ten bytes in a Parquet file or a shuffle, but over a hundred in a
    task's hash table or sort. Spark's default of 64 to 128 MB for a task is therefore
    lowered; smaller values and more partitions set for the session stay.
    """
    for key, most in (("spark.sql.files.maxPartitionBytes", TASK_BYTES), ("spark.sql.adaptive.advisoryPartitionSizeInBytes", MERGED_BYTES)):
        if _bytes(spark.conf.get(key)) > most:
            spark.conf.set(key, str(most))
    first = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    partitions = int(spark.conf.get(first, None) or spark.conf.get("spark.sql.shuffle.partitions"))
    if table_bytes // SHUFFLED_BYTES > partitions:
        spark.conf.set(first, str(table_bytes // SHUFFLED_BYTES))


def _bytes(text: str) -> int:
    """A size setting such as 64MB, 16m or 1048576b in bytes."""
    number, unit = re.fullmatch(r"(\d+)([a-z]*)", text.strip().lower()).groups()
    return int(number) << 10 * " kmgtp".index(unit[0] if unit and unit != "b" else " ")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A local session without the setting gets a fresh folder of its own; a
    cluster session without it is an error, because a machine-local folder is
    not visible to every executor.
    """
    sc = spark.sparkContext
    folder = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if folder:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(folder)
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="pitwatch-")
    spark.conf.set("spark.checkpoint.dir", folder)
    sc.setCheckpointDir(folder)
    return folder


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/pitwatch/{job}-{uuid.uuid4().hex[:12]}"
