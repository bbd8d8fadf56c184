"""DuckDB reference SQL for the snapshot queries, used to test the Spark jobs.

Tables are views under their own names. These fragments spell out, in plain
SQL over another engine, what the snapshot parsing and flattening return.
"""

# Snapshot name grammar, as in pitwatch.functions.names.SNAPSHOT_NAME.
_RX = (r"^([a-z]+)([A-Z_][A-Za-z_]*)?([0-9]{4}-[0-9]{2}-[0-9]{2}-[0-9]{2}\.[0-9]{2}\.[0-9]{2}\.[0-9]{6})"
       r"-([A-Za-z]{3})\.json$")


def denver_instant_sql(naive: str) -> str:
    """SQL for a naive Denver wall time read as an instant, the earlier one when ambiguous."""
    t = f"timezone('America/Denver', {naive})"
    return (f"(CASE WHEN timezone('America/Denver', {t} - INTERVAL 1 HOUR) = {naive} "
            f"THEN {t} - INTERVAL 1 HOUR ELSE {t} END)")


# Every snapshot_files row with the parts of its name (nulls when it does not parse).
SNAPSHOT_NAMES_SQL = f"""
named AS (
  SELECT f.*,
    CASE WHEN regexp_matches(file_name, '{_RX}') THEN regexp_extract(file_name, '{_RX}', 1) END AS site,
    CASE WHEN regexp_matches(file_name, '{_RX}') THEN regexp_extract(file_name, '{_RX}', 2) END AS infix,
    CASE WHEN regexp_matches(file_name, '{_RX}') THEN regexp_extract(file_name, '{_RX}', 3) END AS stamp,
    CASE WHEN regexp_matches(file_name, '{_RX}') THEN regexp_extract(file_name, '{_RX}', 4) END AS weekday
  FROM snapshot_files f
),
named_at AS (
  SELECT *, {denver_instant_sql("try_strptime(stamp, '%Y-%m-%d-%H.%M.%S.%f')")} AS polled_at FROM named
),
judged AS (
  SELECT *, CASE WHEN polled_at IS NULL THEN 'bad_name'
                 WHEN NOT (CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END)
                 THEN 'bad_json' END AS reason
  FROM named_at
)"""


def _int(path: str, typ: str = "INTEGER") -> str:
    return (f"CASE WHEN json_type(payload, '{path}') IN ('UBIGINT', 'BIGINT') "
            f"THEN TRY_CAST(payload->>'{path}' AS {typ}) END")


def _num(path: str, typ: str = "DOUBLE") -> str:
    return (f"CASE WHEN json_type(payload, '{path}') IN ('UBIGINT', 'BIGINT', 'DOUBLE') "
            f"THEN TRY_CAST(payload->>'{path}' AS {typ}) END")


# One typed row per (site, polled_at) from its chosen copy, with landed_at and payload kept.
FLAT_SNAPSHOTS_SQL = SNAPSHOT_NAMES_SQL + f""",
chosen AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY site, polled_at
                                 ORDER BY landed_at, bucket <> 'raw', file_name) AS rn
    FROM judged WHERE reason IS NULL) WHERE rn = 1
),
flat AS (
  SELECT site, polled_at,
    {_int('$.reference_time', 'BIGINT')} AS observed_at,
    {_int('$.clouds')} AS clouds,
    {_num('$.rain."1h"')} AS rain_1h,
    {_num('$.snow."1h"')} AS snow_1h,
    {_num('$.wind.speed')} AS wind_speed,
    {_int('$.wind.deg')} AS wind_deg,
    {_int('$.humidity')} AS humidity,
    {_int('$.pressure.press')} AS pressure,
    {_num('$.temperature.temp', 'DECIMAL(5,2)')} AS temp_k,
    {_num('$.temperature.feels_like', 'DECIMAL(5,2)')} AS feels_k,
    {_int('$.visibility_distance')} AS visibility,
    CASE WHEN json_type(payload, '$.status') = 'VARCHAR' THEN payload->>'$.status' END AS status,
    landed_at, bucket, file_name, payload
  FROM chosen
)"""

FLATTEN_SNAPSHOT_SQL = "WITH " + FLAT_SNAPSHOTS_SQL + """
SELECT site, polled_at, observed_at, clouds, rain_1h, snow_1h, wind_speed, wind_deg, humidity,
       pressure, temp_k, feels_k, visibility, status
FROM flat"""

PARSE_SNAPSHOT_NAME_SQL = "WITH " + SNAPSHOT_NAMES_SQL + """
SELECT file_name, bucket, site, infix, stamp, weekday, polled_at FROM named_at"""

QUARANTINE_BAD_SNAPSHOTS_SQL = "WITH " + SNAPSHOT_NAMES_SQL + """
SELECT file_name, bucket, landed_at, reason FROM judged WHERE reason IS NOT NULL"""


def fahrenheit_hundredths_sql(kelvin: str) -> str:
    """SQL for degrees F in hundredths of a 2-place Kelvin value, rounded half away from zero."""
    n = f"((CAST({kelvin} * 100 AS BIGINT) - 27315) * 9)"
    return f"(sign({n}) * ((2 * abs({n}) + 5) // 10) + 3200)"


# Site anchors of the alignment: degrees F in hundredths at each poll with a temperature.
ANCHORS_SQL = FLAT_SNAPSHOTS_SQL + f""",
anchors AS (
  SELECT site, polled_at AS at, {fahrenheit_hundredths_sql('temp_k')} AS yh
  FROM flat WHERE temp_k IS NOT NULL
)"""

COMPLETE_POLLS_SQL = "WITH " + FLAT_SNAPSHOTS_SQL + """
SELECT polled_at, CAST(count(DISTINCT site) AS INTEGER) AS n_sites, list_sort(list(DISTINCT site)) AS sites
FROM flat GROUP BY polled_at HAVING count(DISTINCT site) >= 2"""

KELVIN_TO_FAHRENHEIT_SQL = "WITH " + FLAT_SNAPSHOTS_SQL + f"""
SELECT site, polled_at, temp_k, {fahrenheit_hundredths_sql('temp_k')} / 100.0 AS temp_f,
       format('{{:,.2f}}', {fahrenheit_hundredths_sql('temp_k')} / 100.0) AS temp_f_text
FROM flat"""

HOURLY_PRECIPITATION_SQL = "WITH " + FLAT_SNAPSHOTS_SQL + f"""
SELECT site, polled_at, {_num('$.rain."1h"')} AS rain_1h, {_num('$.rain."3h"')} AS rain_3h,
       {_num('$.snow."1h"')} AS snow_1h, {_num('$.snow."3h"')} AS snow_3h
FROM flat"""

WIDEN_BY_SITE_SQL = "WITH " + FLAT_SNAPSHOTS_SQL + """
SELECT polled_at, map_from_entries(list(struct_pack(k := site, v := temp_k))) AS temp_k_by_site,
       CAST(count(*) AS INTEGER) AS n_sites
FROM flat GROUP BY polled_at"""

# The default pair: the two sites sharing the most poll times, ties to smaller names.
BUSIEST_PAIR_SQL = FLAT_SNAPSHOTS_SQL + """,
pair AS (
  SELECT a.site AS site_a, b.site AS site_b FROM flat a JOIN flat b
    ON a.polled_at = b.polled_at AND a.site < b.site
  GROUP BY 1, 2 ORDER BY count(*) DESC, 1, 2 LIMIT 1
),
paired AS (
  SELECT a.polled_at, a.observed_at AS observed_at_a, b.observed_at AS observed_at_b,
         a.temp_k AS temp_k_a, b.temp_k AS temp_k_b
  FROM pair p JOIN flat a ON a.site = p.site_a JOIN flat b ON b.site = p.site_b AND b.polled_at = a.polled_at
)"""

JOIN_ON_POLL_TIME_SQL = "WITH " + BUSIEST_PAIR_SQL + f"""
SELECT polled_at, observed_at_a AS a_observed_at, observed_at_b AS b_observed_at,
       {fahrenheit_hundredths_sql('temp_k_a')} / 100.0 AS a_temp_f,
       {fahrenheit_hundredths_sql('temp_k_b')} / 100.0 AS b_temp_f
FROM paired"""

JOIN_ON_OBSERVED_TIME_SQL = "WITH " + BUSIEST_PAIR_SQL + """
SELECT polled_at, observed_at_a AS observed_at, temp_k_a AS a_temp_k, temp_k_b AS b_temp_k
FROM paired WHERE observed_at_a = observed_at_b"""

FILTER_PADDED_RANGE_SQL = "WITH " + SNAPSHOT_NAMES_SQL + f"""
SELECT DISTINCT file_name, site, polled_at FROM named_at
WHERE polled_at > {denver_instant_sql("TIMESTAMP '2021-11-07 00:30:00'")} - INTERVAL 1 MINUTE
  AND polled_at < {denver_instant_sql("TIMESTAMP '2021-11-07 02:30:00'")} + INTERVAL 1 MINUTE"""

FORMAT_SNAPSHOT_NAME_SQL = "WITH " + FLAT_SNAPSHOTS_SQL + """
SELECT site, polled_at,
       site || strftime(timezone('America/Denver', polled_at), '%Y-%m-%d-%H.%M.%S.%f') || '-'
            || strftime(timezone('America/Denver', polled_at), '%a') || '.json' AS file_name
FROM flat"""
