"""Independent DuckDB formulations of the jobs, used by the tests as reference answers.

Each constant is a complete DuckDB query over the delivered tables registered as views
under their own names (``obs_lines``, ``aqi_lines``, ``station_lines``, ...).  They are
written differently from the Spark jobs on purpose: the gap fill uses list windows
(quadratic, fine for small test folders), typing uses DuckDB casts with an explicit
``trunc``, and correlations use the textbook co-moment formula.
"""

from __future__ import annotations

MEASURE_POSITIONS = {"windDir": 8, "windSpd": 11, "cloudHigh": 13, "visby": 17, "temp": 21, "dewpt": 23}
MEASURE_CODES = {"windDir": 999, "windSpd": 999, "cloudHigh": 99999, "visby": 9999, "temp": 9999, "dewpt": 9999}
JOINED = ["temp", "dewpt", "visby", "windSpd", "cloudHigh", "windDir"]
NUMBER = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"


def _num(text: str) -> str:
    return (f"CASE WHEN regexp_full_match(trim({text}), '{NUMBER}') "
            f"THEN TRY_CAST(trunc(TRY_CAST(trim({text}) AS FLOAT)) AS INTEGER) END")


def _fill(col: str, key: str) -> str:
    return (f"coalesce({col}, CAST(trunc(list_avg(list_slice(list({col}) FILTER (WHERE {col} IS NOT NULL) "
            f"OVER (PARTITION BY {key} ORDER BY ts, source_file, line_no "
            f"ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), -3, -1))) AS INTEGER), 0) AS {col}")


def _pearson(y: str, x: str) -> str:
    return (f"CASE WHEN min({x}) < max({x}) AND min({y}) < max({y}) THEN "
            f"regr_sxy({y}, {x}) / sqrt(regr_sxx({y}, {x}) * regr_syy({y}, {x})) END")


_typed_measures = ",\n  ".join(
    f"CASE WHEN m_{m} IN ({MEASURE_CODES[m]}, -999) THEN NULL ELSE m_{m} END AS {m}" for m in MEASURE_POSITIONS
)
_raw_measures = ",\n    ".join(f"{_num(f'f[{p}]')} AS m_{m}" for m, p in MEASURE_POSITIONS.items())

_MASKED_OBSERVATIONS_TEMPLATE = f"""
obs_split AS (
  SELECT source_file, line_no, line, string_split(rtrim(line, ','), ',') AS f
  FROM (SELECT DISTINCT source_file, line_no, line FROM {{source}})
),
obs_valid AS (
  SELECT source_file, line_no, f[1] AS stationId,
    try_strptime(f[3] || f[4], '%Y%m%d%H%M') AS ts,
    {_raw_measures},
    split_part(f[1007], ';', 1) AS remarks
  FROM obs_split
  WHERE len(f) >= 1008 AND regexp_full_match(f[3], '[0-9]{{8}}') AND regexp_full_match(f[4], '[0-9]{{4}}')
    AND try_strptime(f[3] || f[4], '%Y%m%d%H%M') IS NOT NULL
),
obs_masked AS (
  SELECT source_file, line_no, stationId, ts,
  {_typed_measures},
  remarks
  FROM obs_valid
)"""

MASKED_OBSERVATIONS_CTE = _MASKED_OBSERVATIONS_TEMPLATE.replace("{source}", "obs_lines")


def masked_observations_cte(source: str) -> str:
    return _MASKED_OBSERVATIONS_TEMPLATE.replace("{source}", source)


_FILL_OBSERVATIONS = f""",
obs AS (
  SELECT source_file, line_no, stationId, ts,
    {", ".join(_fill(m, "stationId") for m in MEASURE_POSITIONS)},
    remarks
  FROM obs_masked
)"""
CLEANED_OBSERVATIONS_CTE = MASKED_OBSERVATIONS_CTE + _FILL_OBSERVATIONS

_when = "f[3]"
_slices = " || ".join(f"substr({_when}, {s}, {n})" for s, n in [(1, 4), (6, 2), (9, 2), (12, 2), (15, 2)])
_slice_digits = " AND ".join(
    f"regexp_full_match(substr({_when}, {s}, {n}), '[0-9]{{{n}}}')" for s, n in [(1, 4), (6, 2), (9, 2), (12, 2), (15, 2)]
)

UNFILLED_TARGETS_CTE = f"""
tgt_split AS (
  SELECT source_file, line_no, line, string_split(rtrim(line, ','), ',') AS f
  FROM (SELECT DISTINCT source_file, line_no, line FROM aqi_lines)
),
tgt_masked AS (
  SELECT source_file, line_no, f[1] AS cityName, try_strptime({_slices}, '%Y%m%d%H%M') AS ts,
    CASE WHEN {_num('f[8]')} = -999 THEN NULL ELSE {_num('f[8]')} END AS aqi
  FROM tgt_split
  WHERE len(f) >= 10 AND length({_when}) >= 16 AND {_slice_digits}
    AND try_strptime({_slices}, '%Y%m%d%H%M') IS NOT NULL
)"""

CLEANED_TARGETS_CTE = UNFILLED_TARGETS_CTE + f""",
tgt AS (
  SELECT source_file, line_no, cityName, ts, {_fill("aqi", "cityName")}
  FROM tgt_masked
)"""

LINKS_CTE = """
links AS (
  SELECT DISTINCT trim(substr(line, 1, 6)) AS stationId,
    regexp_extract(source_file, '(^|/)stations/([^/]+)/', 2) AS city
  FROM station_lines
  WHERE line_no > 2 AND trim(substr(line, 1, 6)) <> ''
    AND regexp_extract(source_file, '(^|/)stations/([^/]+)/', 2) <> ''
)"""

PAIRS_CTE = f"""
pairs AS (
  SELECT t.cityName, o.stationId, t.ts, t.aqi, {", ".join(f"o.{m}" for m in JOINED)},
    o.source_file AS obs_file, o.line_no AS obs_line, t.source_file AS aqi_file, t.line_no AS aqi_line
  FROM obs o JOIN links l ON l.stationId = o.stationId
  JOIN tgt t ON lower(t.cityName) = l.city AND t.ts = o.ts
)"""

LAG_PAIRS_CTE = f"""
lag_pairs AS (
  SELECT r.k AS offset_hours, t.cityName, o.stationId, t.aqi, {", ".join(f"o.{m}" for m in JOINED)}
  FROM obs o JOIN links l ON l.stationId = o.stationId
  CROSS JOIN range(-12, 13) r(k)
  JOIN tgt t ON lower(t.cityName) = l.city AND t.ts = o.ts + to_hours(r.k)
)"""

_ALL = "WITH" + CLEANED_OBSERVATIONS_CTE + "," + CLEANED_TARGETS_CTE + "," + LINKS_CTE


def _long(source: str, keys: str, with_time: bool) -> str:
    parts = []
    if with_time:
        parts.append(f"SELECT {keys}, 'aqi' AS x, 'ts' AS y, 0.0::DOUBLE AS cr, 1 AS flag, count(*) AS n "
                     f"FROM {source} GROUP BY ALL")
    for m in JOINED:
        parts.append(f"SELECT {keys}, 'aqi' AS x, '{m}' AS y, {_pearson('aqi', m)} AS cr, 0 AS flag, "
                     f"regr_count(aqi, {m}) AS n FROM {source} GROUP BY ALL")
    return "\nUNION ALL\n".join(parts)


INGEST_OBSERVATIONS_SQL = _ALL + "\nSELECT * FROM obs"


def cleaned_observations_sql(source: str) -> str:
    """Cleaned observations over any line table with the ``obs_lines`` columns."""
    return "WITH" + masked_observations_cte(source) + _FILL_OBSERVATIONS + "\nSELECT * FROM obs"
MASK_SENTINELS_SQL = "WITH" + MASKED_OBSERVATIONS_CTE + "\nSELECT * FROM obs_masked"
INGEST_TARGETS_SQL = "WITH" + CLEANED_TARGETS_CTE + "\nSELECT * FROM tgt"
ALIGNED_JOIN_SQL = _ALL + "," + PAIRS_CTE + "\nSELECT * FROM pairs"
TARGET_FIELD_CORRELATIONS_SQL = (
    _ALL + "," + PAIRS_CTE + ", p0 AS (SELECT 0 AS offset_hours, * FROM pairs)\n" + _long("p0", "offset_hours", True)
)
LAG_SWEEP_SQL = _ALL + "," + LAG_PAIRS_CTE + "\n" + _long("lag_pairs", "offset_hours", True)
CITY_LAG_SWEEP_SQL = (
    _ALL + "," + LAG_PAIRS_CTE + "\nSELECT cityName, offset_hours, y, cr, n FROM (\n"
    + _long("lag_pairs", "cityName, offset_hours", False) + ")"
)
PER_STATION_CORRELATIONS_SQL = (
    _ALL + "," + PAIRS_CTE + "\nSELECT stationId, y, cr, n FROM (\n" + _long("pairs", "stationId", False) + ")"
)

_matrix_fields = ["aqi", *JOINED]
CORRELATION_MATRIX_SQL = _ALL + "," + PAIRS_CTE + "\n" + "\nUNION ALL\n".join(
    f"SELECT 0 AS offset_hours, '{a}' AS x, '{b}' AS y, {_pearson(a, b)} AS cr, 0 AS flag, "
    f"regr_count({a}, {b}) AS n FROM pairs"
    for a in _matrix_fields for b in _matrix_fields if a != b
)

OBSERVATION_QUARANTINE_SQL = """
WITH src AS (SELECT DISTINCT source_file, line_no, line FROM obs_lines),
s AS (SELECT *, string_split(rtrim(line, ','), ',') AS f FROM src),
r AS (
  SELECT source_file, line_no, line,
    CASE WHEN rtrim(line, ',') = '' OR len(f) < 1008 THEN 'too_few_fields'
         WHEN length(f[3]) <> 8 THEN 'bad_date_field'
         WHEN NOT (regexp_full_match(f[3], '[0-9]{8}') AND regexp_full_match(f[4], '[0-9]{4}'))
              OR try_strptime(f[3] || f[4], '%Y%m%d%H%M') IS NULL THEN 'bad_time'
    END AS reason
  FROM s
)
SELECT source_file, line_no, reason, line FROM r WHERE reason IS NOT NULL"""

TARGET_QUARANTINE_SQL = f"""
WITH src AS (SELECT DISTINCT source_file, line_no, line FROM aqi_lines),
s AS (SELECT *, string_split(rtrim(line, ','), ',') AS f FROM src),
r AS (
  SELECT source_file, line_no, line,
    CASE WHEN rtrim(line, ',') = '' OR len(f) < 10 THEN 'too_few_fields'
         WHEN length({_when}) < 16 THEN 'bad_date_field'
         WHEN NOT ({_slice_digits}) OR try_strptime({_slices}, '%Y%m%d%H%M') IS NULL THEN 'bad_time'
    END AS reason
  FROM s
)
SELECT source_file, line_no, reason, line FROM r WHERE reason IS NOT NULL"""

# -- cleaned-table derivatives ---------------------------------------------------------------

_MEASURE_LIST = ", ".join(MEASURE_POSITIONS)

SHIFT_OBSERVATIONS_SQL = _ALL + f"""
SELECT source_file, line_no, stationId, ts + INTERVAL 3 HOUR AS ts, {_MEASURE_LIST}, remarks FROM obs"""

EXPORT_CLEAN_OBSERVATIONS_SQL = _ALL + """
SELECT source_file, line_no,
  stationId || ',' || strftime(ts, '%Y%m%d%H%M') || ',' || windDir::VARCHAR || ',' || windSpd::VARCHAR || ','
    || cloudHigh::VARCHAR || ',' || visby::VARCHAR || ',' || temp::VARCHAR || ',' || dewpt::VARCHAR || ','
    || remarks AS text
FROM obs"""

HOURLY_STATION_MEANS_SQL = _ALL + f"""
SELECT stationId, date_trunc('hour', ts) AS hour, count(*) AS reports,
  {", ".join(f"avg({m}) AS {m}" for m in JOINED)}
FROM obs GROUP BY stationId, date_trunc('hour', ts)"""

STATION_REPORT_RATES_SQL = "WITH" + MASKED_OBSERVATIONS_CTE + """
SELECT stationId, CAST(ts AS DATE) AS day, count(*) AS reports, CAST(count(DISTINCT hour(ts)) AS INTEGER) AS hours
FROM obs_masked GROUP BY stationId, CAST(ts AS DATE)"""

_DAILY_CTE = "WITH" + CLEANED_TARGETS_CTE + """,
daily AS (
  SELECT t.cityName, CAST(t.ts AS DATE) AS day, count(*) AS readings, count(DISTINCT t.ts) AS hours,
    count(*) FILTER (WHERE m.aqi IS NULL) AS missing, avg(t.aqi) AS mean_aqi, min(t.aqi) AS min_aqi,
    max(t.aqi) AS max_aqi
  FROM tgt t JOIN tgt_masked m USING (source_file, line_no)
  GROUP BY t.cityName, CAST(t.ts AS DATE)
)"""
TARGET_DAILY_SUMMARY_SQL = _DAILY_CTE + "\nSELECT * FROM daily"
CLEANEST_DAYS_SQL = _DAILY_CTE + """
SELECT cityName, CAST(rank AS INTEGER) AS rank, day, mean_aqi FROM (
  SELECT *, row_number() OVER (PARTITION BY cityName ORDER BY mean_aqi, day) AS rank FROM daily
) WHERE rank <= 5"""

ROLLING_TARGET_MEANS_SQL = "WITH" + CLEANED_TARGETS_CTE + """
SELECT a.source_file, a.line_no, a.cityName, a.ts, count(*) AS n, avg(b.aqi) AS mean_24h
FROM tgt a JOIN tgt b ON a.cityName = b.cityName AND b.ts <= a.ts AND b.ts > a.ts - INTERVAL 24 HOUR
GROUP BY a.source_file, a.line_no, a.cityName, a.ts"""

MISSING_TARGET_HOURS_SQL = "WITH" + UNFILLED_TARGETS_CTE + """,
span AS (SELECT cityName, min(ts) AS first, max(ts) AS last FROM tgt_masked GROUP BY cityName),
grid AS (
  SELECT cityName, unnest(generate_series(
    date_trunc('hour', first) + CASE WHEN first = date_trunc('hour', first) THEN INTERVAL 0 HOUR ELSE INTERVAL 1 HOUR END,
    date_trunc('hour', last), INTERVAL 1 HOUR)) AS ts
  FROM span
)
SELECT g.cityName, g.ts, EXISTS (SELECT 1 FROM tgt_masked m WHERE m.cityName = g.cityName AND m.ts = g.ts) AS had_rows
FROM grid g
WHERE NOT EXISTS (SELECT 1 FROM tgt_masked m WHERE m.cityName = g.cityName AND m.ts = g.ts AND m.aqi IS NOT NULL)"""

_tuple_text = " || '|' || ".join(f"coalesce({m}::VARCHAR, 'null')" for m in MEASURE_POSITIONS)
DUPLICATE_REPORT_AUDIT_SQL = "WITH" + MASKED_OBSERVATIONS_CTE + f"""
SELECT stationId, ts, count(*) AS copies, count(DISTINCT {_tuple_text}) AS variants,
  count(DISTINCT source_file) AS files
FROM obs_masked GROUP BY stationId, ts HAVING count(*) > 1"""

SENTINEL_PROFILE_SQL = "WITH" + MASKED_OBSERVATIONS_CTE + ",\nflags AS (SELECT m.*, " + ", ".join(
    f"v.m_{m} IS NULL AS bad_{m}" for m in MEASURE_POSITIONS
) + " FROM obs_masked m JOIN obs_valid v USING (source_file, line_no))\n" + "\nUNION ALL\n".join(
    f"SELECT stationId, '{m}' AS field, count(*) AS rows, count(*) FILTER (WHERE {m} IS NULL) AS missing, "
    f"count(*) FILTER (WHERE bad_{m}) AS unreadable FROM flags GROUP BY stationId"
    for m in MEASURE_POSITIONS
)

_late = """
SELECT '{kind}' AS kind, f.source_file, f.landed_at, f.lines, m.max_ts,
  CAST(trunc((epoch(f.landed_at) - epoch(m.max_ts)) / 3600) AS BIGINT) AS delay_hours,
  trunc((epoch(f.landed_at) - epoch(m.max_ts)) / 3600) > 72 AS late
FROM (SELECT source_file, max(landed_at) AS landed_at, count(DISTINCT line_no) AS lines
      FROM {table} WHERE landed_at IS NOT NULL GROUP BY source_file) f
LEFT JOIN (SELECT source_file, max(ts) AS max_ts FROM {clean} GROUP BY source_file) m USING (source_file)"""
LATE_FILE_AUDIT_SQL = ("WITH" + MASKED_OBSERVATIONS_CTE + "," + UNFILLED_TARGETS_CTE + "\n"
                       + _late.format(kind="obs", table="obs_lines", clean="obs_masked")
                       + "\nUNION ALL\n" + _late.format(kind="aqi", table="aqi_lines", clean="tgt_masked"))

UNMATCHED_OBSERVATIONS_SQL = _ALL + "," + PAIRS_CTE + """
SELECT o.source_file, o.line_no, o.stationId, o.ts,
  CASE WHEN o.stationId NOT IN (SELECT stationId FROM links) THEN 'no_city'
       WHEN minute(o.ts) <> 0 OR second(o.ts) <> 0 THEN 'off_hour'
       ELSE 'no_reading' END AS reason
FROM obs o
WHERE NOT EXISTS (SELECT 1 FROM pairs p WHERE p.obs_file = o.source_file AND p.obs_line = o.line_no)"""

ASOF_OBSERVATION_JOIN_SQL = _ALL + f"""
SELECT aqi_file, aqi_line, cityName, ts, aqi, stationId, obs_ts, {", ".join(JOINED)} FROM (
  SELECT t.source_file AS aqi_file, t.line_no AS aqi_line, t.cityName, t.ts, t.aqi, l.stationId,
    o.ts AS obs_ts, {", ".join(f"o.{m}" for m in JOINED)},
    row_number() OVER (PARTITION BY t.source_file, t.line_no, l.stationId
                       ORDER BY o.ts DESC, o.source_file DESC, o.line_no DESC) AS r
  FROM tgt t JOIN links l ON l.city = lower(t.cityName)
  JOIN obs o ON o.stationId = l.stationId AND o.ts <= t.ts AND o.ts >= t.ts - INTERVAL 3 HOUR
) WHERE r = 1"""

CITY_HOURLY_WEATHER_SQL = _ALL + f""",
weather AS (
  SELECT l.city, date_trunc('hour', o.ts) AS hour, count(*) AS reports,
    {", ".join(f"avg(o.{m}) AS {m}" for m in JOINED)}
  FROM obs o JOIN links l USING (stationId) GROUP BY l.city, date_trunc('hour', o.ts)
),
readings AS (SELECT cityName, ts AS hour, count(*) AS readings, avg(aqi) AS aqi FROM tgt GROUP BY cityName, ts)
SELECT r.cityName, r.hour, w.reports, r.readings, r.aqi, {", ".join(f"w.{m}" for m in JOINED)}
FROM readings r JOIN weather w ON w.city = lower(r.cityName) AND w.hour = r.hour"""

# -- stations ----------------------------------------------------------------------------------

_LISTING = "regexp_extract(source_file, '(^|/)stations/([^/]+)/([^/]+)/[^/]+$', {g})"
_ring = (f"CASE WHEN starts_with({_LISTING.format(g=3)}, {_LISTING.format(g=2)} || '-') "
         f"AND {_LISTING.format(g=2)} <> '' "
         f"THEN substr({_LISTING.format(g=3)}, length({_LISTING.format(g=2)}) + 2) END")
_city = f"CASE WHEN ({_ring}) IS NOT NULL THEN {_LISTING.format(g=2)} END"


def _fw(start: int, length: int) -> str:
    return f"nullif(trim(substr(line, {start}, {length})), '')"


def _dec(text: str) -> str:
    return f"CASE WHEN regexp_full_match({text}, '{NUMBER}') THEN TRY_CAST({text} AS DOUBLE) END"


CATALOGUE_CTE = f"""
catalogue AS (
  SELECT source_file, line_no, {_fw(1, 6)} AS usaf, {_fw(8, 5)} AS wban, {_fw(14, 30)} AS name,
    {_fw(45, 50)} AS country, {_fw(96, 30)} AS state,
    {_dec(_fw(127, 8))} AS latitude, {_dec(_fw(136, 9))} AS longitude,
    CASE WHEN {_dec(_fw(146, 9))} = -999.9 THEN NULL ELSE {_dec(_fw(146, 9))} END AS elevation,
    {_city} AS city, {_ring} AS ring
  FROM station_lines
  WHERE line_no > 2 AND trim(line) <> ''
)"""
STATION_CATALOGUE_SQL = "WITH" + CATALOGUE_CTE + "\nSELECT * FROM catalogue"

INVENTORY_CTE = f"""
inventory AS (
  SELECT source_file, line_no, {_fw(1, 6)} AS usaf, {_fw(8, 5)} AS wban,
    CAST(substr(line, 45, 4) AS INTEGER) AS year, CAST(m + 1 AS INTEGER) AS month,
    TRY_CAST(trim(substr(line, 49 + 5 * m, 5)) AS BIGINT) AS reported,
    {_city} AS city, {_ring} AS ring
  FROM inventory_lines, range(12) r(m)
  WHERE regexp_full_match(substr(line, 45, 4), '[0-9]{{4}}')
)"""
STATION_INVENTORY_SQL = "WITH" + INVENTORY_CTE + "\nSELECT * FROM inventory"

STATION_CITY_LINKS_SQL = "WITH" + CATALOGUE_CTE + """
SELECT usaf, city, list_sort(list(DISTINCT ring) FILTER (WHERE ring IS NOT NULL)) AS rings, count(*) AS listings
FROM catalogue WHERE city IS NOT NULL GROUP BY usaf, city"""

INVENTORY_RECONCILIATION_SQL = _ALL + "," + INVENTORY_CTE + """,
claims AS (SELECT usaf, year, month, max(reported) AS claimed FROM inventory GROUP BY usaf, year, month),
seen AS (SELECT stationId AS usaf, year(ts) AS year, month(ts) AS month, count(*) AS observed FROM obs GROUP BY ALL)
SELECT c.usaf, c.year, c.month, c.claimed, coalesce(s.observed, 0) AS observed,
  coalesce(s.observed, 0) - c.claimed AS diff
FROM claims c LEFT JOIN seen s USING (usaf, year, month)"""

NEARBY_STATION_PAIRS_SQL = "WITH" + CATALOGUE_CTE + """,
located AS (
  SELECT usaf, latitude, longitude FROM (
    SELECT *, row_number() OVER (PARTITION BY usaf ORDER BY source_file, line_no) AS r
    FROM catalogue WHERE usaf IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
  ) WHERE r = 1
),
d AS (
  SELECT a.usaf AS usaf_a, b.usaf AS usaf_b,
    2 * 6371.0 * asin(least(1.0, sqrt(
      pow(sin(radians(b.latitude - a.latitude) / 2), 2)
      + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin(radians(b.longitude - a.longitude) / 2), 2)
    ))) AS distance_km
  FROM located a JOIN located b ON a.usaf < b.usaf
)
SELECT * FROM d WHERE distance_km <= 100.0"""

# -- upserts and deduplication -----------------------------------------------------------------

TARGET_READINGS_UPSERT_SQL = "WITH" + UNFILLED_TARGETS_CTE + """,
landed AS (SELECT DISTINCT source_file, line_no, landed_at FROM aqi_lines)
SELECT cityName, ts, aqi, source_file, line_no FROM (
  SELECT m.*, row_number() OVER (
    PARTITION BY m.cityName, m.ts
    ORDER BY (m.aqi IS NOT NULL) DESC, (l.landed_at IS NOT NULL) DESC, l.landed_at DESC,
             m.source_file DESC, m.line_no DESC) AS r
  FROM tgt_masked m JOIN landed l USING (source_file, line_no)
) WHERE r = 1"""

DEDUPE_OBSERVATION_LINES_SQL = (
    "WITH" + masked_observations_cte("obs_lines") + """,
kept AS (
  SELECT o.source_file, o.line_no, l.line FROM obs_masked o
  JOIN (SELECT DISTINCT source_file, line_no, line FROM obs_lines) l USING (source_file, line_no)
),
first_copy AS (
  SELECT DISTINCT k.source_file, k.line_no, k.line FROM kept k
  WHERE (k.source_file, k.line_no) = (
    SELECT min((k2.source_file, k2.line_no)) FROM kept k2 WHERE k2.line = k.line)
)""".replace("\nkept AS", "\nkept AS") + ","
    + masked_observations_cte("first_copy").replace("obs_split AS", "obs_split2 AS").replace(
        "obs_valid AS", "obs_valid2 AS").replace("obs_masked AS", "obs_masked2 AS").replace(
        "FROM obs_split\n", "FROM obs_split2\n").replace("FROM obs_valid\n", "FROM obs_valid2\n")
    + _FILL_OBSERVATIONS.replace("FROM obs_masked", "FROM obs_masked2")
    + "\nSELECT * FROM obs"
)

# -- gaps ----------------------------------------------------------------------------------------

GAP_RUNS_SQL = "WITH" + MASKED_OBSERVATIONS_CTE + ",\nlong AS (\n" + "\nUNION ALL\n".join(
    f"SELECT stationId, '{m}' AS field, ts, source_file, line_no, {m} IS NULL AS missing FROM obs_masked"
    for m in MEASURE_POSITIONS
) + """
),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY stationId, field ORDER BY ts, source_file, line_no)
    - row_number() OVER (PARTITION BY stationId, field, missing ORDER BY ts, source_file, line_no) AS island
  FROM long
)
SELECT stationId, field,
  first(source_file ORDER BY ts, source_file, line_no) AS start_file,
  first(line_no ORDER BY ts, source_file, line_no) AS start_line,
  min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS length
FROM numbered WHERE missing GROUP BY stationId, field, island"""

# -- lags and reports ------------------------------------------------------------------------------

LAG_FIELD_REPORT_SQL = (
    _ALL + "," + LAG_PAIRS_CTE + ",\nsweep AS (\n" + _long("lag_pairs", "offset_hours", False) + "\n)\n"
    + "SELECT offset_hours, " + ", ".join(
        f"max(CASE WHEN y = '{m}' THEN CAST(trunc(round(cr * 100, 6)) AS INTEGER) END) AS {m}" for m in JOINED
    ) + " FROM sweep GROUP BY offset_hours"
)

BEST_LAG_PER_FIELD_SQL = (
    _ALL + "," + LAG_PAIRS_CTE + ",\nsweep AS (\n" + _long("lag_pairs", "offset_hours", False) + "\n)\n"
    + """SELECT y, offset_hours, cr, n FROM (
  SELECT *, row_number() OVER (PARTITION BY y ORDER BY abs(cr) DESC, abs(offset_hours), offset_hours) AS r
  FROM sweep WHERE cr IS NOT NULL
) WHERE r = 1"""
)

RING_LINKS_CTE = f"""
ring_links AS (
  SELECT DISTINCT trim(substr(line, 1, 6)) AS stationId, {_city} AS city, {_ring} AS ring
  FROM station_lines
  WHERE line_no > 2 AND trim(substr(line, 1, 6)) <> '' AND ({_ring}) IS NOT NULL
)"""
RING_LAG_CORRELATIONS_SQL = _ALL + "," + RING_LINKS_CTE + f""",
ring_pairs AS (
  SELECT rl.ring, r.k AS offset_hours, t.aqi, {", ".join(f"o.{m}" for m in JOINED)}
  FROM obs o JOIN ring_links rl ON rl.stationId = o.stationId
  CROSS JOIN range(-12, 13) r(k)
  JOIN tgt t ON lower(t.cityName) = rl.city AND t.ts = o.ts + to_hours(r.k)
)
SELECT ring, offset_hours, y, cr, n FROM (
""" + _long("ring_pairs", "ring, offset_hours", False) + ")"

LAG_SWEEP_CUSTOM_SQL_SQL = _ALL + f""",
custom_pairs AS (
  SELECT r.k AS offset_hours, o.ts + to_hours(r.k) AS ts, t.aqi, {", ".join(f"o.{m}" for m in JOINED)}
  FROM obs o CROSS JOIN range(-3, 4) r(k)
  JOIN links l ON l.stationId = o.stationId
  JOIN tgt t ON t.ts = o.ts + to_hours(r.k) AND l.city = lower(t.cityName)
  WHERE minute(o.ts) = 0
)
""" + _long("custom_pairs", "offset_hours", True)

# -- modelling tables -------------------------------------------------------------------------------

FEATURE_TABLE_SQL = _ALL + "," + PAIRS_CTE + """
SELECT obs_file, obs_line, aqi_file, aqi_line, ts, CAST(aqi AS DOUBLE) AS label,
  CAST(temp AS DOUBLE) AS temp, CAST(dewpt AS DOUBLE) AS dewpt, CAST(windSpd AS DOUBLE) AS windSpd,
  CAST(windDir AS DOUBLE) AS windDir, CAST(cloudHigh AS DOUBLE) AS cloudHigh, CAST(visby AS DOUBLE) AS visby
FROM pairs"""

TRAIN_TEST_SPLIT_SQL = _ALL + "," + PAIRS_CTE + """
SELECT obs_file, obs_line, aqi_file, aqi_line, CAST(bucket AS INTEGER) AS bucket, bucket < 70 AS is_train FROM (
  SELECT *, CAST('0x' || substr(md5(strftime(ts, '%Y-%m-%d %H:%M:%S')), 1, 8) AS BIGINT) % 100 AS bucket
  FROM pairs
)"""

ORDERED_PREVIEW_SQL = _ALL + "," + PAIRS_CTE + """
SELECT CAST(rank AS INTEGER) AS rank, cityName, stationId, ts, aqi, temp, dewpt, visby, windSpd, cloudHigh, windDir,
  obs_file, obs_line, aqi_file, aqi_line FROM (
  SELECT *, row_number() OVER (ORDER BY ts, cityName, stationId, obs_file, obs_line, aqi_file, aqi_line) AS rank
  FROM pairs
) WHERE rank <= 100"""

LAG_COUNTS_SQL = _ALL + "," + LAG_PAIRS_CTE + """
SELECT offset_hours, count(*) AS pairs FROM lag_pairs GROUP BY offset_hours"""
