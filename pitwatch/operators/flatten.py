"""Snapshot validation, copy selection and flattening.

A snapshot file row is a candidate when its name follows the snapshot grammar
and its payload is one JSON object. Each (site, polled_at) keeps one copy: the
earliest landed, then raw before backfill, then the smallest name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwatch.functions.names import local_date, with_snapshot_name_parts
from pitwatch.schemas import LONG_COLUMNS, PAYLOAD_FIELDS


def is_json_object(payload: Column) -> Column:
    """True when the text is exactly one JSON object (possibly over many lines).

    The parser ignores what follows a complete value. So the text is parsed as the first
    item of a list that ends with the text's hash: anything after the object breaks the list.
    """
    mark = F.xxhash64(payload)
    listed = F.try_parse_json(F.concat(F.lit("["), payload, F.lit(","), mark.cast("string"), F.lit("]")))
    is_object = payload.rlike(r"^[ \t\r\n]*\{")
    return F.coalesce(is_object & (F.try_variant_get(listed, "$[1]", "bigint") == mark), F.lit(False))


def typed(doc: Column, path: str, kind: str) -> Column:
    """The value at ``path`` of a parsed document as ``kind``; null when it is absent or of another JSON type.

    Text is never read as a number, and a number with a fraction is no integer.
    """
    found = F.schema_of_variant(F.try_variant_get(doc, path, "variant"))
    fits = {"string": found == "STRING", "int": found == "BIGINT", "bigint": found == "BIGINT"}.get(kind, is_number(found))
    return F.when(fits, F.try_variant_get(doc, path, kind))


def is_number(kind: Column) -> Column:
    """Whether a type name of ``schema_of_variant`` is that of a JSON number."""
    return kind.isin("BIGINT", "DOUBLE") | kind.startswith("DECIMAL")


def with_name_parts(files: DataFrame, name_col: str = "file_name") -> DataFrame:
    """Add site, infix, stamp, weekday and polled_at parsed from the file name."""
    return with_snapshot_name_parts(files, F.col(name_col))


def rejection_reason(files: DataFrame) -> DataFrame:
    """Every snapshot file row with ``reason``: bad_name, bad_json or null when accepted."""
    named = with_name_parts(files)
    return named.withColumn(
        "reason",
        F.when(F.col("polled_at").isNull(), F.lit("bad_name"))
        .when(~is_json_object(F.col("payload")), F.lit("bad_json")),
    )


def quarantine(files: DataFrame) -> DataFrame:
    """Rejected rows with one reason each, repeats included."""
    return (rejection_reason(files).where(F.col("reason").isNotNull())
            .select("file_name", "bucket", "landed_at", "reason"))


def candidates(files: DataFrame) -> DataFrame:
    """Rows a load may take: parsable name and a JSON-object payload."""
    return rejection_reason(files).where(F.col("reason").isNull()).drop("reason")


def choose_copies(cands: DataFrame) -> DataFrame:
    """One candidate per (site, polled_at): earliest landed, raw first, smallest name.

    Candidates are dealt out before they are compared. There are few copies to leave out early,
    and the tasks that read the files would sort whole payloads for it, however large a file is.
    """
    order = F.struct(F.col("landed_at"), (F.col("bucket") != "raw").alias("not_raw"), F.col("file_name"))
    return (cands.repartition("site", "polled_at").groupBy("site", "polled_at")
            .agg(F.min_by(F.struct("landed_at", "bucket", "file_name", "payload"), order).alias("c"))
            .select("site", "polled_at", "c.*"))


def flatten_payload(df: DataFrame, payload: str = "payload") -> DataFrame:
    """Add the twelve typed measures decoded from the payload text."""
    parsed = df.withColumn("_p", F.try_parse_json(payload))
    return parsed.select("*", *(typed(F.col("_p"), path, kind).alias(name) for name, (path, kind) in PAYLOAD_FIELDS.items())).drop("_p")


def chosen_copies(files: DataFrame) -> DataFrame:
    """The chosen copy of every (site, polled_at), with landed_at, bucket, file_name and payload."""
    return choose_copies(candidates(files.select("file_name", "bucket", "landed_at", "payload")))


def flatten_snapshots(files: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One typed row per (site, polled_at) from the raw feed; ``keep`` adds copy columns."""
    flat = flatten_payload(chosen_copies(files))
    return flat.select(*LONG_COLUMNS, *keep)


def with_poll_date(flat: DataFrame) -> DataFrame:
    """Add poll_date, the Denver calendar date of polled_at."""
    return flat.withColumn("poll_date", local_date(F.col("polled_at")))
