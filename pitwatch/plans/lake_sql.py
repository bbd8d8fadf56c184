"""DuckDB reference SQL for the lake-listing queries, used to test the Spark jobs."""

from pitwatch.plans.snapshot_sql import _RX, FLAT_SNAPSHOTS_SQL, denver_instant_sql

_SEG = r"regexp_extract(path, '([^/]*)$', 1)"

_NAMED_OBJECTS = f"""named_objects AS (
  SELECT o.*, {_SEG} AS seg,
    CASE WHEN regexp_matches({_SEG}, '{_RX}') THEN regexp_extract({_SEG}, '{_RX}', 1) END AS site,
    CASE WHEN regexp_matches({_SEG}, '{_RX}') THEN regexp_extract({_SEG}, '{_RX}', 3) END AS stamp,
    CASE WHEN regexp_matches({_SEG}, '{_RX}') THEN regexp_extract({_SEG}, '{_RX}', 4) END AS weekday
  FROM lake_objects o
),
named_objects_at AS (
  SELECT *, {denver_instant_sql("try_strptime(stamp, '%Y-%m-%d-%H.%M.%S.%f')")} AS polled_at FROM named_objects
),
written AS (
  SELECT DISTINCT {denver_instant_sql("try_strptime(regexp_extract(path, '^transformed/([^/]+)[.]parquet/_SUCCESS$', 1), '%Y-%m-%d-%H.%M.%S.%f')")} AS polled_at
  FROM lake_objects WHERE regexp_matches(path, '^transformed/([^/]+)[.]parquet/_SUCCESS$')
)"""

FILE_MANIFEST_SQL = "WITH " + _NAMED_OBJECTS + """
SELECT seg AS filename, site AS location, stamp AS datetime, weekday AS day, size_bytes
FROM named_objects WHERE zone = 'raw' AND site IS NOT NULL"""

PAIR_FILES_SQL = "WITH m AS (" + FILE_MANIFEST_SQL + """)
SELECT datetime, day, max(location) AS location_one, max(filename) AS file_one,
       min(location) AS location_two, min(filename) AS file_two, count(*) AS n_files
FROM m GROUP BY 1, 2 HAVING count(*) > 1"""

STORAGE_BYTES_SQL = f"""
SELECT zone, CAST(coalesce(sum(size_bytes) FILTER (WHERE NOT regexp_matches({_SEG}, '^[_.]')), 0) AS BIGINT) AS bytes,
       count(*) FILTER (WHERE NOT regexp_matches({_SEG}, '^[_.]')) AS n_objects
FROM lake_objects GROUP BY zone"""


def _human_sql(n: str, base: int, units: tuple[str, ...]) -> str:
    parts = [f"WHEN {n} > {base ** k} THEN printf('%.2f', {n} / {float(base ** k)}) || ' {u}'"
             for k, u in reversed(list(enumerate(units, start=1)))]
    return "CASE " + " ".join(parts) + f" ELSE CAST({n} AS VARCHAR) || ' B' END"


_SI = _human_sql("bytes", 1000, ("KB", "MB", "GB", "TB"))
_IEC = _human_sql("bytes", 1024, ("KiB", "MiB", "GiB", "TiB"))

STORAGE_REPORT_SQL = f"SELECT zone, bytes, {_SI} AS si, {_IEC} AS iec FROM (" + STORAGE_BYTES_SQL + ")"

HUMAN_BYTES_SQL = f"SELECT bytes, {_SI} AS si, {_IEC} AS iec FROM (SELECT DISTINCT size_bytes AS bytes FROM lake_objects)"

UNFINISHED_OUTPUTS_SQL = f"""
SELECT folder, count(*) AS n_objects, sum(size_bytes) AS bytes, max(modified_at) AS last_modified
FROM (SELECT *, regexp_extract(path, '^(transformed/[^/]+[.]parquet)/', 1) AS folder
      FROM lake_objects WHERE zone = 'transformed')
WHERE folder <> '' GROUP BY folder HAVING NOT bool_or({_SEG} = '_SUCCESS')"""

NEW_FILES_ANTI_JOIN_SQL = "WITH " + _NAMED_OBJECTS + """
SELECT path, site, polled_at, size_bytes FROM named_objects_at
WHERE zone = 'raw' AND polled_at IS NOT NULL AND polled_at NOT IN (SELECT polled_at FROM written)"""

APPEND_NEW_POLLS_SQL = "WITH " + FLAT_SNAPSHOTS_SQL + ", " + _NAMED_OBJECTS + """
SELECT polled_at, CAST(count(DISTINCT site) AS INTEGER) AS n_sites, list_sort(list(DISTINCT site)) AS sites
FROM flat WHERE polled_at NOT IN (SELECT polled_at FROM written)
GROUP BY polled_at HAVING count(DISTINCT site) >= 2"""

FILTER_BY_NAME_SQL = "WITH " + _NAMED_OBJECTS + """
SELECT path, zone, polled_at FROM named_objects_at WHERE zone IN ('raw', 'backfill') AND site = 'quarrybend'"""

RECONCILE_LAKE_LISTING_SQL = """
WITH feed AS (
  SELECT path, CAST(octet_length(encode(arg_min(payload, (landed_at, payload)))) AS BIGINT) AS feed_bytes
  FROM (SELECT bucket || '/' || file_name AS path, landed_at, payload FROM snapshot_files) GROUP BY path
),
listed AS (SELECT path, size_bytes AS listed_bytes FROM lake_objects WHERE zone IN ('raw', 'backfill'))
SELECT * FROM (
  SELECT coalesce(f.path, l.path) AS path,
         CASE WHEN l.path IS NULL THEN 'missing_in_listing' WHEN f.path IS NULL THEN 'missing_in_feed'
              WHEN f.feed_bytes <> l.listed_bytes THEN 'size_mismatch' END AS status,
         f.feed_bytes, l.listed_bytes
  FROM feed f FULL OUTER JOIN listed l ON f.path = l.path)
WHERE status IS NOT NULL"""
