"""DuckDB reference SQL for what the batch jobs leave in their tables."""

from pitwatch.plans.snapshot_sql import FLAT_SNAPSHOTS_SQL, SNAPSHOT_NAMES_SQL, _int, _num

_MEASURES = ("observed_at", "clouds", "rain_1h", "snow_1h", "wind_speed", "wind_deg", "humidity",
             "pressure", "temp_k", "feels_k", "visibility", "status")
_LONG = "site, polled_at, " + ", ".join(_MEASURES)
_DAY = "CAST(timezone('America/Denver', polled_at) AS DATE)"

SNAPSHOTS_TO_LONG_SQL = "WITH " + FLAT_SNAPSHOTS_SQL + f"""
SELECT {_LONG}, {_DAY} AS poll_date FROM flat"""

SCAN_PARQUET_SQL = f"SELECT * FROM ({SNAPSHOTS_TO_LONG_SQL}) WHERE poll_date = DATE '2021-11-07'"

COMPACT_PARQUET_SQL = SNAPSHOTS_TO_LONG_SQL

SNAPSHOTS_TO_WIDE_SQL = "WITH " + FLAT_SNAPSHOTS_SQL + """,
pair AS (
  SELECT a.site AS site_a, b.site AS site_b FROM flat a JOIN flat b
    ON a.polled_at = b.polled_at AND a.site < b.site
  GROUP BY 1, 2 ORDER BY count(*) DESC, 1, 2 LIMIT 1
)
SELECT a.polled_at, """ + ", ".join(f"a.{m} AS {m}_a" for m in _MEASURES) + ", " + \
    ", ".join(f"b.{m} AS {m}_b" for m in _MEASURES) + """
FROM pair p JOIN flat a ON a.site = p.site_a JOIN flat b ON b.site = p.site_b AND b.polled_at = a.polled_at"""

UPSERT_SNAPSHOTS_SQL = "WITH " + SNAPSHOT_NAMES_SQL + f""",
last AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY site, polled_at
                                 ORDER BY landed_at DESC, bucket <> 'raw' DESC, file_name DESC) AS rn
    FROM judged WHERE reason IS NULL) WHERE rn = 1
)
SELECT site, polled_at, {_int('$.reference_time', 'BIGINT')} AS observed_at, {_int('$.clouds')} AS clouds,
  {_num('$.rain."1h"')} AS rain_1h, {_num('$.snow."1h"')} AS snow_1h, {_num('$.wind.speed')} AS wind_speed,
  {_int('$.wind.deg')} AS wind_deg, {_int('$.humidity')} AS humidity, {_int('$.pressure.press')} AS pressure,
  {_num('$.temperature.temp', 'DECIMAL(5,2)')} AS temp_k, {_num('$.temperature.feels_like', 'DECIMAL(5,2)')} AS feels_k,
  {_int('$.visibility_distance')} AS visibility,
  CASE WHEN json_type(payload, '$.status') = 'VARCHAR' THEN payload->>'$.status' END AS status, landed_at
FROM last"""

LAND_SNAPSHOTS_SQL = "WITH " + SNAPSHOT_NAMES_SQL + f"""
SELECT file_name, site, polled_at, {_DAY} AS poll_date, arg_min(payload, (landed_at, payload)) AS payload
FROM named_at WHERE bucket = 'raw' AND polled_at IS NOT NULL GROUP BY file_name, site, polled_at"""

BACKFILL_SNAPSHOTS_SQL = """
WITH src AS (
  SELECT file_name, CASE WHEN bool_or(bucket = 'raw') THEN 'raw' ELSE 'backfill' END AS source
  FROM snapshot_files GROUP BY file_name
)
SELECT s.file_name, s.source, min(f.landed_at) AS landed_at, arg_min(f.payload, (f.landed_at, f.payload)) AS payload
FROM src s JOIN snapshot_files f ON f.file_name = s.file_name AND f.bucket = s.source
GROUP BY s.file_name, s.source"""

INGEST_SENSOR_EXPORTS_SQL = """
SELECT DISTINCT device, ts, temp_f, unused, CAST(timezone('America/Denver', ts) AS DATE) AS reading_date
FROM sensor_readings WHERE ts IS NOT NULL"""

SCAN_SENSOR_CSV_SQL = "SELECT export_file, ts, temp_f, unused FROM sensor_readings"
