"""DuckDB reference SQL for the weather reports, used to test the Spark jobs."""

from pitwatch.plans.snapshot_sql import FLAT_SNAPSHOTS_SQL, SNAPSHOT_NAMES_SQL

_DAY = "CAST(timezone('America/Denver', polled_at) AS DATE)"
_TEMP_F = "((CAST(temp_k AS DOUBLE) - 273.15) * 9 / 5 + 32)"

SITE_DAILY_WEATHER_SQL = "WITH " + FLAT_SNAPSHOTS_SQL + f"""
SELECT site, {_DAY} AS day, count(*) AS n_polls, count(DISTINCT observed_at) AS n_observations,
       min({_TEMP_F}) AS min_temp_f, max({_TEMP_F}) AS max_temp_f, avg({_TEMP_F}) AS avg_temp_f,
       max(wind_speed) AS max_wind_speed
FROM flat GROUP BY 1, 2"""

POLL_GAPS_SQL = "WITH " + FLAT_SNAPSHOTS_SQL + f"""
SELECT site, day, count(*) AS n_polls, min(polled_at) AS first_poll, max(polled_at) AS last_poll,
       max(gap) AS max_gap_s
FROM (SELECT site, polled_at, {_DAY} AS day,
             (epoch_us(polled_at) - epoch_us(lag(polled_at) OVER (PARTITION BY site, {_DAY} ORDER BY polled_at)))
               / 1000000.0 AS gap
      FROM flat) GROUP BY 1, 2"""

_DELAYS = FLAT_SNAPSHOTS_SQL + f""",
delays AS (
  SELECT site, polled_at, {_DAY} AS day, (epoch_us(landed_at) - epoch_us(polled_at)) / 1000000.0 AS delay_s
  FROM flat
)"""

LANDING_LATENCY_SQL = "WITH " + _DELAYS + """
SELECT site, day, count(*) AS n, avg(delay_s) AS avg_delay_s, max(delay_s) AS max_delay_s,
       min(delay_s) FILTER (WHERE cd >= 0.5) AS p50_delay_s, min(delay_s) FILTER (WHERE cd >= 0.95) AS p95_delay_s
FROM (SELECT *, cume_dist() OVER (PARTITION BY site, day ORDER BY delay_s) AS cd FROM delays)
GROUP BY 1, 2"""

DUPLICATE_LANDINGS_SQL = """
SELECT file_name, count(*) AS n_rows, count(*) FILTER (WHERE bucket = 'raw') AS n_raw,
       count(*) FILTER (WHERE bucket = 'backfill') AS n_backfill, min(landed_at) AS first_landed,
       max(landed_at) AS last_landed, count(DISTINCT payload) = 1 AS same_payload
FROM snapshot_files GROUP BY 1 HAVING count(*) >= 2"""

OBSERVATION_RUNS_SQL = "WITH " + FLAT_SNAPSHOTS_SQL + """
SELECT site, observed_at, count(*) AS n_polls, min(polled_at) AS first_poll, max(polled_at) AS last_poll,
       (epoch_us(min(polled_at)) - observed_at * 1000000) / 1000000.0 AS lag_s
FROM flat WHERE observed_at IS NOT NULL GROUP BY 1, 2"""

WEATHER_STATUS_COUNTS_SQL = "WITH " + FLAT_SNAPSHOTS_SQL + """
SELECT site, status, count(*) AS n_polls FROM flat GROUP BY 1, 2"""

LATE_SNAPSHOT_REPORT_SQL = "WITH " + SNAPSHOT_NAMES_SQL + """
SELECT file_name, site, polled_at, landed_at, delay_s FROM (
  SELECT file_name, site, polled_at, min(landed_at) AS landed_at,
         (epoch_us(min(landed_at)) - epoch_us(polled_at)) / 1000000.0 AS delay_s
  FROM named_at WHERE bucket = 'raw' AND polled_at IS NOT NULL GROUP BY 1, 2, 3)
WHERE delay_s > 600"""

from pitwatch.plans.alignment import interpolation_sql
from pitwatch.plans.snapshot_sql import ANCHORS_SQL

SITE_TEMPERATURE_MINUTELY_SQL = "WITH " + ANCHORS_SQL + f""",
minutes AS (
  SELECT site, unnest(generate_series(
           to_timestamp(ceil(epoch_us(min(a.at)) / 60000000.0) * 60), date_trunc('minute', max(a.at)),
           INTERVAL 1 MINUTE)) AS mt
  FROM anchors a GROUP BY site
),
br AS (
  SELECT p.*, n.at AS x1, n.yh AS y1h FROM (
    SELECT m.*, a.at AS x0, a.yh AS y0h FROM minutes m
    ASOF LEFT JOIN anchors a ON m.site = a.site AND m.mt >= a.at) p
  ASOF LEFT JOIN anchors n ON p.site = n.site AND p.mt <= n.at
)
SELECT site, mt AS minute, {interpolation_sql('mt', 'x0', 'y0h', 'x1', 'y1h')} AS temp_f FROM br"""

STREAM_LANDING_VOLUME_SQL = "WITH " + SNAPSHOT_NAMES_SQL + """
SELECT bucket, site, CAST(timezone('America/Denver', landed_at) AS DATE) AS landed_date, count(*) AS n_rows,
       CAST(sum(octet_length(encode(payload))) AS BIGINT) AS payload_bytes
FROM named GROUP BY 1, 2, 3"""
