"""DuckDB reference SQL for the probe reports, used to test the Spark jobs."""

from pitwatch.plans.alignment import interpolation_sql
from pitwatch.plans.snapshot_sql import ANCHORS_SQL, FLAT_SNAPSHOTS_SQL
from pitwatch.plans.weather_sql import SITE_DAILY_WEATHER_SQL

_CLEAN = """clean AS (
  SELECT DISTINCT device, ts, temp_f FROM sensor_readings
  WHERE ts IS NOT NULL AND temp_f IS NOT NULL AND temp_f <> 999.99
)"""

SESSIONS_SQL = _CLEAN + """,
flagged AS (
  SELECT *, CASE WHEN prev IS NULL OR epoch_us(ts) - epoch_us(prev) > 1800000000 THEN ts END AS start
  FROM (SELECT *, lag(ts) OVER (PARTITION BY device ORDER BY ts) AS prev FROM clean)
),
sessions AS (
  SELECT device, ts, temp_f, max(start) OVER (PARTITION BY device ORDER BY ts) AS session_start FROM flagged
)"""

COOK_SESSIONS_SQL = "WITH " + SESSIONS_SQL + """
SELECT device, session_start, max(ts) AS session_end, count(*) AS n_readings,
       avg(CAST(temp_f AS DOUBLE)) AS avg_temp_f, max(temp_f) AS max_temp_f
FROM sessions GROUP BY 1, 2"""

DOWNSAMPLE_SENSOR_SQL = "WITH " + _CLEAN + """
SELECT device, date_trunc('minute', ts) AS minute, count(*) AS n_readings, avg(CAST(temp_f AS DOUBLE)) AS avg_temp_f
FROM clean GROUP BY 1, 2"""

SENSOR_HOURLY_STATS_SQL = "WITH " + _CLEAN + """
SELECT c.*, coalesce(f.n, 0) AS n_faults FROM (
  SELECT device, date_trunc('hour', ts) AS hour, count(*) AS n_readings, min(temp_f) AS min_temp_f,
         max(temp_f) AS max_temp_f, avg(CAST(temp_f AS DOUBLE)) AS avg_temp_f
  FROM clean GROUP BY 1, 2) c
LEFT JOIN (SELECT device, date_trunc('hour', ts) AS hour, count(*) AS n FROM sensor_readings
           WHERE temp_f = 999.99 GROUP BY 1, 2) f USING (device, hour)"""

SENSOR_GAPS_SQL = "WITH " + _CLEAN + """
SELECT device, prev AS gap_start, ts AS gap_end, (epoch_us(ts) - epoch_us(prev)) / 1000000.0 AS gap_s
FROM (SELECT device, ts, lag(ts) OVER (PARTITION BY device ORDER BY ts) AS prev
      FROM (SELECT DISTINCT device, ts FROM clean))
WHERE epoch_us(ts) - epoch_us(prev) > 600000000"""

DEVICE_REGISTRY_CHECK_SQL = """
SELECT r.device, count(*) AS n_rows, bool_or(d.device IS NOT NULL) AS registered,
       any_value(lower(trim(d.site))) AS site,
       coalesce(bool_or(lower(trim(d.site)) IN (SELECT site FROM sites)), false) AS site_known,
       count(*) FILTER (WHERE r.ts IS NOT NULL AND d.device IS NOT NULL
                        AND (r.ts < d.installed_at OR (d.removed_at IS NOT NULL AND r.ts >= d.removed_at)))
         AS n_outside_install
FROM sensor_readings r LEFT JOIN sensor_devices d ON d.device = r.device GROUP BY 1"""

STITCH_EXPORTS_SQL = """
SELECT device, ts, temp_f FROM (SELECT DISTINCT device, ts, temp_f, unused FROM sensor_readings)"""

_REGISTERED_SESSIONS = SESSIONS_SQL + """,
reg_sessions AS (
  SELECT s.*, lower(trim(d.site)) AS site FROM sessions s JOIN sensor_devices d USING (device)
)"""

WIND_EXPOSURE_BY_SESSION_SQL = "WITH " + FLAT_SNAPSHOTS_SQL + "," + _REGISTERED_SESSIONS + """,
spans AS (SELECT device, site, session_start, max(ts) AS session_end FROM reg_sessions GROUP BY 1, 2, 3)
SELECT s.device, s.session_start, count(f.polled_at) AS n_snapshots, avg(f.wind_speed) AS avg_wind_speed,
       max(f.wind_speed) AS max_wind_speed, count(*) FILTER (WHERE f.rain_1h > 0 OR f.snow_1h > 0) AS n_wet
FROM spans s LEFT JOIN flat f ON f.site = s.site AND f.polled_at BETWEEN s.session_start AND s.session_end
GROUP BY 1, 2"""

SESSION_AMBIENT_DELTA_SQL = "WITH " + ANCHORS_SQL + "," + _REGISTERED_SESSIONS + f""",
br AS (
  SELECT p.*, n.at AS x1, n.yh AS y1h FROM (
    SELECT k.*, a.at AS x0, a.yh AS y0h FROM reg_sessions k
    ASOF LEFT JOIN anchors a ON k.site = a.site AND k.ts >= a.at) p
  ASOF LEFT JOIN anchors n ON p.site = n.site AND p.ts <= n.at
),
amb AS (SELECT *, {interpolation_sql('ts', 'x0', 'y0h', 'x1', 'y1h')} AS ambient_f FROM br)
SELECT device, session_start, count(*) AS n_readings, avg(CAST(temp_f AS DOUBLE)) AS avg_temp_f,
       count(ambient_f) AS n_ambient, avg(ambient_f) AS avg_ambient_f,
       avg(CAST(temp_f AS DOUBLE)) - avg(ambient_f) AS delta_f
FROM amb GROUP BY 1, 2"""

SESSION_WEATHER_SENSITIVITY_SQL = SESSION_AMBIENT_DELTA_SQL.split("\nSELECT device, session_start, count(*)")[0] + """
SELECT device, session_start, count(*) AS n_pairs,
       regr_slope(CAST(temp_f AS DOUBLE), ambient_f) AS slope_f_per_f, regr_r2(CAST(temp_f AS DOUBLE), ambient_f) AS r2
FROM amb WHERE ambient_f IS NOT NULL GROUP BY 1, 2"""

DAILY_COOK_WEATHER_SQL = "WITH w AS (" + SITE_DAILY_WEATHER_SQL + ")," + _CLEAN + """
SELECT c.device, c.day, c.site, c.n_readings, c.avg_temp_f, w.avg_temp_f AS site_avg_temp_f,
       w.max_wind_speed AS site_max_wind_speed
FROM (SELECT k.device, CAST(timezone('America/Denver', k.ts) AS DATE) AS day, lower(trim(d.site)) AS site,
             count(*) AS n_readings, avg(CAST(k.temp_f AS DOUBLE)) AS avg_temp_f
      FROM clean k JOIN sensor_devices d USING (device) GROUP BY 1, 2, 3) c
LEFT JOIN w ON w.site = c.site AND w.day = c.day"""

SENSOR_ANOMALY_ALERTS_SQL = "WITH " + _CLEAN + """
SELECT device, ts, temp_f, baseline_f, baseline_f - CAST(temp_f AS DOUBLE) AS drop_f FROM (
  SELECT device, ts, temp_f,
         count(*) OVER w AS n, avg(CAST(temp_f AS DOUBLE)) OVER w AS baseline_f
  FROM clean
  WINDOW w AS (PARTITION BY device ORDER BY ts RANGE BETWEEN INTERVAL 5 MINUTE PRECEDING
               AND INTERVAL 1 MICROSECOND PRECEDING))
WHERE n >= 10 AND CAST(temp_f AS DOUBLE) < baseline_f - 25"""

_EXPORT_TOKEN = r"[0-9]{4}\.[0-9]{2}\.[0-9]{2}\.[0-9]{2}\.[0-9]{2}\.[0-9]{2}"
_EXPORT_RX = rf"^(.*)_({_EXPORT_TOKEN})-({_EXPORT_TOKEN})_(.*)\.csv$"


def _export_instant(group: int) -> str:
    from pitwatch.plans.snapshot_sql import denver_instant_sql
    token = f"CASE WHEN regexp_matches(export_file, '{_EXPORT_RX}') THEN regexp_extract(export_file, '{_EXPORT_RX}', {group}) END"
    return denver_instant_sql(f"try_strptime({token}, '%Y.%m.%d.%H.%M.%S')")


EXPORT_COVERAGE_SQL = f"""
SELECT device, export_file, any_value(rs) AS range_start, any_value(re) AS range_end, count(*) AS n_rows,
       count(*) FILTER (WHERE ts IS NULL) AS n_null_ts, min(ts) AS first_ts, max(ts) AS last_ts,
       count(*) FILTER (WHERE ts IS NOT NULL AND rs IS NOT NULL AND (ts < rs OR ts > re)) AS n_outside
FROM (SELECT *, {_export_instant(2)} AS rs, {_export_instant(3)} AS re FROM sensor_readings)
GROUP BY 1, 2"""

EXPORT_OVERLAP_CONFLICTS_SQL = """
SELECT device, ts, count(DISTINCT export_file) AS n_exports, count(DISTINCT temp_f) AS n_values,
       min(temp_f) AS min_temp_f, max(temp_f) AS max_temp_f
FROM sensor_readings WHERE ts IS NOT NULL AND temp_f IS NOT NULL
GROUP BY 1, 2 HAVING count(DISTINCT temp_f) > 1"""
