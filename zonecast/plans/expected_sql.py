"""Expected-result SQL (DuckDB dialect) stating what the exact queries return.

Each constant is one self-contained statement over the tables of a data folder,
registered as views under their own names. The test suite runs them in DuckDB
and compares with the Spark results. Nearest-centre assignment is written here
as a lateral top-1 per row, which is only suitable for checking.
"""

_VALID = "valid AS (SELECT * FROM ride_pickups WHERE isfinite(lat) AND isfinite(lon))"

_ASSIGNED = f"""{_VALID},
assigned AS (
  SELECT v.dt, v.lat, v.lon, v.base, z.cid AS prediction, z.clat, z.clon, z.d2
  FROM valid v, LATERAL (
    SELECT CAST(cid AS INTEGER) AS cid, clat, clon,
           (v.lat - clat) * (v.lat - clat) + (v.lon - clon) * (v.lon - clon) AS d2
    FROM zone_centres ORDER BY d2, cid LIMIT 1) z)"""

_UTC = "timezone('UTC', dt)"


def _cell(col: str, units: int) -> str:
    return f"CAST(floor(round({col} * 100000000) / {units}) AS BIGINT)"


# Strict line parse: split at commas after dropping trailing empty fields, trim
# characters up to U+0020 around the coordinates, accept finite decimal numbers.
_NUM = r"'^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$'"
_TRIM = r"'^[\x00-\x20]+|[\x00-\x20]+$'"


def _strict(source: str, keep: str) -> str:
    return f"""split AS (
  SELECT {keep}, string_split(regexp_replace(value, ',+$', ''), ',') AS f FROM {source}),
fields AS (
  SELECT {keep}, len(f) AS nf, f[1] AS dt, f[4] AS base,
         regexp_replace(f[2], {_TRIM}, '', 'g') AS lat_t,
         regexp_replace(f[3], {_TRIM}, '', 'g') AS lon_t FROM split),
numbers AS (
  SELECT *, CASE WHEN regexp_matches(lat_t, {_NUM}) THEN TRY_CAST(lat_t AS DOUBLE) END AS lat,
            CASE WHEN regexp_matches(lon_t, {_NUM}) THEN TRY_CAST(lon_t AS DOUBLE) END AS lon FROM fields),
parsed AS (
  SELECT *, CASE WHEN nf < 4 THEN 'short'
                 WHEN lat IS NULL OR lon IS NULL OR NOT isfinite(lat) OR NOT isfinite(lon) THEN 'bad_number'
            END AS reason FROM numbers)"""


def _assign_parsed(keep: str) -> str:
    return f"""good AS (SELECT * FROM parsed WHERE reason IS NULL),
enriched AS (
  SELECT {keep}, z.cid, g.dt, g.lat, g.lon, g.base, z.clat, z.clon
  FROM good g, LATERAL (
    SELECT CAST(cid AS INTEGER) AS cid, clat, clon,
           (g.lat - clat) * (g.lat - clat) + (g.lon - clon) * (g.lon - clon) AS d2
    FROM zone_centres ORDER BY d2, cid LIMIT 1) z)"""


ASSIGN_ZONES = f"WITH {_ASSIGNED} SELECT dt, lat, lon, base, prediction FROM assigned"

WITH_CENTRES = f"WITH {_ASSIGNED} SELECT prediction AS cid, dt, lat, lon, base, clat, clon FROM assigned"

WITH_FEATURES = f"WITH {_VALID} SELECT dt, lat, lon, base, [lat, lon] AS features FROM valid"

BUSIEST_HOURS = f"""WITH {_ASSIGNED}
SELECT CAST(hour({_UTC}) AS INTEGER) AS hour, prediction, count(*) AS count
FROM assigned GROUP BY 1, 2"""

TOP_HOURS = f"""WITH {_ASSIGNED}
SELECT CAST(hour({_UTC}) AS INTEGER) AS hour, prediction, count(*) AS count
FROM assigned GROUP BY 1, 2 ORDER BY count DESC, hour ASC NULLS FIRST, prediction LIMIT 20"""

CALENDAR_COUNTS = f"""WITH {_ASSIGNED}
SELECT CAST(month({_UTC}) AS INTEGER) AS month, CAST(day({_UTC}) AS INTEGER) AS day,
       CAST(hour({_UTC}) AS INTEGER) AS hour, prediction, count(*) AS count
FROM assigned GROUP BY 1, 2, 3, 4"""

ZONE_COUNTS = f"WITH {_ASSIGNED} SELECT prediction, count(*) AS count FROM assigned GROUP BY 1"

HOURLY_TOTALS = f"""WITH {_ASSIGNED}
SELECT CAST(hour({_UTC}) AS INTEGER) AS hr, count(*) AS ct FROM assigned GROUP BY 1"""

DENSITY_GRID = f"""WITH {_VALID}
SELECT {_cell('lat', 1000000)} AS cell_y, {_cell('lon', 1000000)} AS cell_x, count(*) AS count
FROM valid GROUP BY 1, 2"""

DENSITY_GRID_FINE = f"""WITH {_VALID}
SELECT {_cell('lat', 100000)} AS cell_y, {_cell('lon', 100000)} AS cell_x, count(*) AS count
FROM valid GROUP BY 1, 2"""

HOT_CELLS = f"""WITH {_VALID},
grid AS (SELECT {_cell('lat', 1000000)} AS cell_y, {_cell('lon', 1000000)} AS cell_x, count(*) AS count
         FROM valid GROUP BY 1, 2)
SELECT CAST(row_number() OVER (ORDER BY count DESC, cell_y, cell_x) AS INTEGER) AS rank, cell_y, cell_x, count
FROM grid ORDER BY rank LIMIT 50"""

BUSIEST_HOUR_PER_ZONE = f"""WITH {_ASSIGNED},
per_hour AS (SELECT prediction, CAST(hour({_UTC}) AS INTEGER) AS hour, count(*) AS count
             FROM assigned WHERE dt IS NOT NULL GROUP BY 1, 2),
ranked AS (SELECT *, row_number() OVER (PARTITION BY prediction ORDER BY count DESC, hour) AS rn,
                  sum(count) OVER (PARTITION BY prediction) AS total FROM per_hour)
SELECT prediction, hour, count, CAST(total AS BIGINT) AS total FROM ranked WHERE rn = 1"""

ZONE_HOUR_SHARE = f"""WITH {_ASSIGNED},
c AS (SELECT CAST(hour({_UTC}) AS INTEGER) AS hour, prediction, count(*) AS count
      FROM assigned WHERE dt IS NOT NULL GROUP BY 1, 2)
SELECT hour, prediction, count, CAST(sum(count) OVER (PARTITION BY hour) AS BIGINT) AS hour_total,
       count / sum(count) OVER (PARTITION BY hour) AS share FROM c"""

WEEKDAY_HOUR_COUNTS = f"""WITH {_ASSIGNED}
SELECT CAST(dayofweek({_UTC}) + 1 AS INTEGER) AS weekday, CAST(hour({_UTC}) AS INTEGER) AS hour,
       prediction, count(*) AS count
FROM assigned WHERE dt IS NOT NULL GROUP BY 1, 2, 3"""

DAILY_ZONE_COUNTS = f"""WITH {_ASSIGNED}
SELECT CAST({_UTC} AS DATE) AS day, prediction, count(*) AS count FROM assigned GROUP BY 1, 2"""

BASE_ZONE_COUNTS = f"WITH {_ASSIGNED} SELECT base, prediction, count(*) AS count FROM assigned GROUP BY 1, 2"

BASE_MONTH_COUNTS = f"""SELECT base, CAST(year({_UTC}) AS INTEGER) AS year, CAST(month({_UTC}) AS INTEGER) AS month,
       count(*) AS count FROM ride_pickups GROUP BY 1, 2, 3"""

MONTHLY_ZONE_MEANS = f"""WITH {_ASSIGNED},
m AS (SELECT CAST(year({_UTC}) AS INTEGER) AS year, CAST(month({_UTC}) AS INTEGER) AS month,
             prediction AS cid, clat, clon, count(*) AS n, avg(lat) AS mean_lat, avg(lon) AS mean_lon
      FROM assigned WHERE dt IS NOT NULL GROUP BY 1, 2, 3, 4, 5)
SELECT year, month, cid, n, mean_lat, mean_lon,
       sqrt((mean_lat - clat) * (mean_lat - clat) + (mean_lon - clon) * (mean_lon - clon)) AS shift FROM m"""

LATE_BACKFILL_COUNTS = f"""SELECT CAST(year({_UTC}) AS INTEGER) AS year, CAST(month({_UTC}) AS INTEGER) AS month,
       count(*) AS count
FROM ride_pickups
WHERE dt < TIMESTAMPTZ '2026-03-01 00:00:00+00' OR dt >= TIMESTAMPTZ '2026-09-01 00:00:00+00'
GROUP BY 1, 2"""

FIRST_PICKUPS = f"""WITH {_ASSIGNED}
SELECT prediction AS cid, dt, lat, lon, base, clat, clon FROM assigned
ORDER BY dt NULLS FIRST, lat NULLS FIRST, lon NULLS FIRST, base NULLS FIRST LIMIT 20"""

TYPED_PICKUPS = f"SELECT strftime({_UTC}, '%Y-%m-%d %H:%M:%S') AS dt, lat, lon, base FROM ride_pickups"

REPEATED_PICKUPS = """SELECT dt, lat, lon, base, count(*) AS copies FROM ride_pickups
GROUP BY dt, lat, lon, base HAVING count(*) > 1"""

INVALID_PICKUPS = """SELECT dt, lat, lon, base,
       CASE WHEN lat IS NULL OR lon IS NULL THEN 'null' ELSE 'not_finite' END AS reason
FROM ride_pickups WHERE lat IS NULL OR lon IS NULL OR NOT isfinite(lat) OR NOT isfinite(lon)"""

FAR_PICKUPS = f"""WITH {_ASSIGNED}
SELECT dt, lat, lon, base, prediction AS cid, sqrt(d2) AS distance FROM assigned WHERE sqrt(d2) > 0.25"""

ZONE_COST = f"WITH {_ASSIGNED} SELECT prediction AS cid, count(*) AS n, sum(d2) AS cost FROM assigned GROUP BY 1"

RECENTRE = f"""WITH {_ASSIGNED},
m AS (SELECT prediction AS cid, count(*) AS n, avg(lat) AS mlat, avg(lon) AS mlon FROM assigned GROUP BY 1)
SELECT CAST(c.cid AS INTEGER) AS cid, coalesce(m.mlat, c.clat) AS clat, coalesce(m.mlon, c.clon) AS clon,
       coalesce(m.n, 0) AS n
FROM zone_centres c LEFT JOIN m ON CAST(c.cid AS INTEGER) = m.cid"""

CENTRE_LOOKUP = "SELECT CAST(cid AS INTEGER) AS cid, clat, clon FROM zone_centres WHERE cid = 7"

SAVED_CENTRES = "SELECT CAST(cid AS INTEGER) AS cid, clat, clon FROM zone_centres"

MOVIE_NAMES = "SELECT name FROM movie_ratings"

EXPORTED_ASSIGNMENTS = f"WITH {_ASSIGNED} SELECT dt, lat, lon, base, prediction AS cid FROM assigned"

PARSED_LINES = f"""WITH {_strict('pickup_lines', 'file, line_no')}
SELECT file, line_no, dt, lat, lon, base FROM parsed WHERE reason IS NULL"""

LINE_QUALITY = f"""WITH {_strict('pickup_lines', 'file, line_no, value')}
SELECT file, count(*) AS lines, count(*) FILTER (WHERE reason IS NULL) AS accepted,
       count(*) FILTER (WHERE reason IS NOT NULL) AS rejected, count(*) FILTER (WHERE value = '') AS blank
FROM parsed GROUP BY file"""

BACKFILL_ENRICHED = f"""WITH {_strict('pickup_lines', 'file, line_no')},
{_assign_parsed('g.file, g.line_no')}
SELECT file, line_no, cid, dt, lat, lon, base, clat, clon FROM enriched"""

ENRICHED_STREAM = f"""WITH {_strict('pickup_messages', 'timestamp')},
{_assign_parsed('g.timestamp')}
SELECT cid, dt, lat, lon, base, clat, clon FROM enriched"""

LIVE_MAP = f"""WITH {_strict('pickup_messages', 'timestamp')},
{_assign_parsed('g.timestamp')}
SELECT cid, any_value(clat) AS clat, any_value(clon) AS clon, CAST(cid AS VARCHAR) AS label, count(*) AS count
FROM enriched GROUP BY cid"""

STREAM_HOURLY_ZONE_COUNTS = f"""WITH {_strict('pickup_messages', 'timestamp')},
{_assign_parsed('g.timestamp')}
SELECT CASE WHEN regexp_matches(dt, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}$')
             AND try_strptime(dt, '%Y-%m-%d %H:%M:%S') IS NOT NULL
            THEN CAST(substr(dt, 12, 2) AS INTEGER) END AS hour,
       cid, count(*) AS count
FROM enriched GROUP BY 1, 2"""

STREAM_REJECTS = f"""WITH {_strict('pickup_messages', 'timestamp')}
SELECT CAST(timezone('UTC', timestamp) AS DATE) AS day, reason, count(*) AS count
FROM parsed WHERE reason IS NOT NULL GROUP BY 1, 2"""

STREAM_FIRST_SEEN_BASES = """WITH split AS (
  SELECT timestamp, string_split(regexp_replace(value, ',+$', ''), ',') AS f FROM pickup_messages)
SELECT f[4] AS base, min(timestamp) AS first_seen, count(*) AS messages
FROM split WHERE len(f) >= 4 GROUP BY 1"""

PUBLISHED_LINES = r"SELECT file, line_no, regexp_replace(value, '\r$', '') AS value FROM pickup_lines"

DEDUPED_MESSAGES = """SELECT topic, partition, "offset", any_value(timestamp) AS timestamp, any_value(value) AS value
FROM pickup_messages GROUP BY topic, partition, "offset\""""

LANDED_ENRICHED = "SELECT topic, partition, \"offset\", timestamp, value FROM enriched_messages"

RESENT_MESSAGES = """WITH m AS (SELECT DISTINCT topic, partition, "offset", timestamp, value FROM pickup_messages)
SELECT value, count(*) AS copies, min(timestamp) AS first_seen, max(timestamp) AS last_seen
FROM m GROUP BY value HAVING count(*) > 1"""

ARRIVAL_LAG_REPORT = r"""WITH t AS (
  SELECT timestamp,
         CASE WHEN regexp_matches(split_part(value, ',', 1), '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
              THEN try_strptime(split_part(value, ',', 1), '%Y-%m-%d %H:%M:%S') END AS pickup
  FROM pickup_messages),
l AS (SELECT CAST(timezone('UTC', timestamp) AS DATE) AS day,
             (epoch_us(timestamp) - epoch_us(pickup)) / 1000000.0 AS lag FROM t)
SELECT day, count(*) AS messages, count(lag) AS timed, count(*) FILTER (WHERE lag > 3600) AS late,
       max(lag) AS max_lag
FROM l GROUP BY day"""

STREAM_TOTAL = "SELECT count(*) AS count FROM enriched_messages"

BASE_ZONE_SHARE = f"""WITH {_ASSIGNED},
c AS (SELECT base, prediction, count(*) AS count FROM assigned GROUP BY 1, 2)
SELECT base, prediction, count, CAST(sum(count) OVER (PARTITION BY prediction) AS BIGINT) AS zone_total,
       count / sum(count) OVER (PARTITION BY prediction) AS share FROM c"""

ZONE_DRIFT = f"""WITH {_ASSIGNED},
m AS (SELECT CAST(year({_UTC}) AS INTEGER) AS year, CAST(month({_UTC}) AS INTEGER) AS month,
             prediction AS cid, clat, clon, count(*) AS n, avg(lat) AS mean_lat, avg(lon) AS mean_lon
      FROM assigned WHERE dt IS NOT NULL GROUP BY 1, 2, 3, 4, 5),
s AS (SELECT year, month, cid, n,
             sqrt((mean_lat - clat) * (mean_lat - clat) + (mean_lon - clon) * (mean_lon - clon)) AS shift FROM m)
SELECT year, month, cid, n, shift FROM s WHERE n >= 30 AND shift > 0.01"""

STREAM_LATE_ARRIVALS = r"""WITH t AS (
  SELECT timestamp,
         CASE WHEN regexp_matches(split_part(value, ',', 1), '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
              THEN try_strptime(split_part(value, ',', 1), '%Y-%m-%d %H:%M:%S') END AS pickup
  FROM pickup_messages)
SELECT CAST(timezone('UTC', timestamp) AS DATE) AS day, count(*) AS messages,
       count(*) FILTER (WHERE (epoch_us(timestamp) - epoch_us(pickup)) / 1000000.0 > 3600) AS late
FROM t GROUP BY 1"""

# Enriched payloads that are one complete JSON object, with each field taken only
# when its JSON type fits the column: integers for cid, numbers for coordinates.
_DECODED = """decoded AS (
  SELECT topic, partition, "offset", timestamp,
         CASE WHEN json_type(value, '$.cid') IN ('UBIGINT', 'BIGINT')
              THEN TRY_CAST(json_extract(value, '$.cid') AS INTEGER) END AS cid,
         json_extract_string(value, '$.dt') AS dt,
         CASE WHEN json_type(value, '$.lat') IN ('DOUBLE', 'UBIGINT', 'BIGINT')
              THEN CAST(json_extract(value, '$.lat') AS DOUBLE) END AS lat,
         CASE WHEN json_type(value, '$.lon') IN ('DOUBLE', 'UBIGINT', 'BIGINT')
              THEN CAST(json_extract(value, '$.lon') AS DOUBLE) END AS lon,
         json_extract_string(value, '$.base') AS base,
         CASE WHEN json_type(value, '$.clat') IN ('DOUBLE', 'UBIGINT', 'BIGINT')
              THEN CAST(json_extract(value, '$.clat') AS DOUBLE) END AS clat,
         CASE WHEN json_type(value, '$.clon') IN ('DOUBLE', 'UBIGINT', 'BIGINT')
              THEN CAST(json_extract(value, '$.clon') AS DOUBLE) END AS clon
  FROM enriched_messages
  WHERE json_valid(value) AND json_type(value) = 'OBJECT')"""

DECODED_ENRICHED = f"""WITH {_DECODED}
SELECT topic, partition, "offset", cid, dt, lat, lon, base, clat, clon FROM decoded"""

STREAM_ZONE_COUNTS = f"WITH {_DECODED} SELECT cid, count(*) AS count FROM decoded WHERE cid IS NOT NULL GROUP BY cid"

STREAM_MARKERS = f"""WITH {_DECODED},
ranked AS (SELECT *, row_number() OVER (PARTITION BY cid ORDER BY timestamp, partition, "offset") AS rn
           FROM decoded WHERE cid IS NOT NULL)
SELECT cid, clat, clon, CAST(cid AS VARCHAR) AS label FROM ranked WHERE rn = 1"""

STREAM_DENSITY = f"""WITH {_DECODED}
SELECT {_cell('lat', 1000000)} AS cell_y, {_cell('lon', 1000000)} AS cell_x, count(*) AS count
FROM decoded WHERE isfinite(lat) AND isfinite(lon) GROUP BY 1, 2"""

ENRICHMENT_AUDIT = f"""WITH {_DECODED},
usable AS (SELECT * FROM decoded WHERE cid IS NOT NULL AND isfinite(lat) AND isfinite(lon)),
scored AS (
  SELECT u.*, z.cid AS expected
  FROM usable u, LATERAL (
    SELECT CAST(cid AS INTEGER) AS cid,
           (u.lat - clat) * (u.lat - clat) + (u.lon - clon) * (u.lon - clon) AS d2
    FROM zone_centres ORDER BY d2, cid LIMIT 1) z)
SELECT s.cid, count(*) AS messages, count(*) FILTER (WHERE s.cid = s.expected) AS agree,
       count(*) FILTER (WHERE c.cid IS NULL OR s.clat IS NULL OR s.clon IS NULL
                              OR s.clat <> c.clat OR s.clon <> c.clon) AS stale_centre
FROM scored s LEFT JOIN zone_centres c ON s.cid = c.cid
GROUP BY s.cid"""

LIVE_DASHBOARD = f"""WITH {_DECODED},
counts AS (SELECT cid, count(*) AS count FROM decoded WHERE cid IS NOT NULL GROUP BY cid),
ranked AS (SELECT *, row_number() OVER (PARTITION BY cid ORDER BY timestamp, partition, "offset") AS rn
           FROM decoded WHERE cid IS NOT NULL)
SELECT c.cid, c.count, r.clat, r.clon, CAST(c.cid AS VARCHAR) AS label
FROM counts c JOIN ranked r ON r.cid = c.cid AND r.rn = 1"""

PICKUP_SCHEMA = """SELECT CAST(ordinal_position AS INTEGER) AS position, column_name AS name,
       CASE data_type WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' WHEN 'VARCHAR' THEN 'string'
                      ELSE lower(data_type) END AS type,
       is_nullable = 'YES' AS nullable
FROM information_schema.columns WHERE table_name = 'ride_pickups'"""

BASE_FIRST_ZONE = f"""WITH {_ASSIGNED},
ranked AS (SELECT *, row_number() OVER (PARTITION BY base ORDER BY dt, lat, lon, prediction) AS rn,
                  count(*) OVER (PARTITION BY base) AS pickups
           FROM assigned WHERE dt IS NOT NULL)
SELECT base, dt AS first_dt, prediction, pickups FROM ranked WHERE rn = 1"""

ZONE_HOUR_TREND = f"""WITH {_ASSIGNED},
c AS (SELECT CAST(year({_UTC}) AS INTEGER) AS year, CAST(month({_UTC}) AS INTEGER) AS month,
             CAST(hour({_UTC}) AS INTEGER) AS hour, prediction, count(*) AS count
      FROM assigned WHERE dt IS NOT NULL GROUP BY 1, 2, 3, 4)
SELECT year, month, hour, prediction, count,
       count - lag(count) OVER (PARTITION BY prediction, hour ORDER BY year, month) AS change FROM c"""

BASE_HOT_CELLS = f"""WITH {_VALID},
c AS (SELECT base, {_cell('lat', 1000000)} AS cell_y, {_cell('lon', 1000000)} AS cell_x, count(*) AS count
      FROM valid GROUP BY 1, 2, 3),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY base ORDER BY count DESC, cell_y, cell_x) AS INTEGER) AS rank FROM c)
SELECT base, rank, cell_y, cell_x, count FROM r WHERE rank <= 5"""

ZONE_WEEKEND_SHARE = f"""WITH {_ASSIGNED},
c AS (SELECT prediction,
             count(*) FILTER (WHERE dayofweek({_UTC}) IN (0, 6)) AS weekend,
             count(*) FILTER (WHERE dayofweek({_UTC}) NOT IN (0, 6)) AS weekday
      FROM assigned WHERE dt IS NOT NULL GROUP BY prediction)
SELECT prediction, weekend, weekday, weekend / (weekend + weekday) AS weekend_share FROM c"""

_FIELD = "regexp_replace(regexp_replace({}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g'), '^\"(.*)\"$', '\\1', 's')"


def _clean(source: str, keep: str, slash_times: bool) -> str:
    """Clean pickups ``good`` of the lines in ``source``, by the rules for tables that are kept."""
    slash = """CASE WHEN regexp_full_match(t, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}:[0-9]{2}')
                   THEN try_strptime(t, '%m/%d/%Y %H:%M:%S') END""" if slash_times else "NULL"
    return f"""fields AS (
  SELECT DISTINCT {keep}, {_FIELD.format('f[1]')} AS t, {_FIELD.format('f[2]')} AS y, {_FIELD.format('f[3]')} AS x,
         coalesce({_FIELD.format('f[4]')}, '') AS b
  FROM (SELECT *, string_split(value, ',') AS f FROM {source})),
typed AS (
  SELECT {keep}, coalesce(
           CASE WHEN regexp_full_match(t, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
                THEN try_strptime(t, '%Y-%m-%d %H:%M:%S') END, {slash}) AS dt,
         CASE WHEN regexp_matches(y, {_NUM}) THEN TRY_CAST(y AS DOUBLE) END AS lat,
         CASE WHEN regexp_matches(x, {_NUM}) THEN TRY_CAST(x AS DOUBLE) END AS lon, b FROM fields),
good AS (
  SELECT {keep}, timezone('UTC', dt) AS dt, lat, lon, nullif(upper(b), '') AS base FROM typed
  WHERE dt IS NOT NULL AND isfinite(lat) AND isfinite(lon) AND regexp_full_match(b, '([Bb][0-9]+)?'))"""


LOADED_PICKUPS = f"""WITH {_clean('pickup_lines', 'file, line_no', True)}
SELECT dt, lat, lon, base, count(*) AS lines FROM good GROUP BY dt, lat, lon, base"""

ZONE_DEMAND_FORECAST = f"""WITH {_ASSIGNED},
hours AS (SELECT unnest(generate_series(TIMESTAMP '2026-03-01', TIMESTAMP '2026-09-07 23:00:00', INTERVAL 1 HOUR)) AS hour),
counts AS (SELECT prediction AS cid, date_trunc('hour', {_UTC}) AS hour, count(*) AS n FROM assigned GROUP BY 1, 2),
known AS (
  SELECT CAST(z.cid AS INTEGER) AS cid, h.hour, CASE WHEN h.hour < TIMESTAMP '2026-09-01' THEN coalesce(c.n, 0) END AS actual
  FROM zone_centres z CROSS JOIN hours h LEFT JOIN counts c ON c.cid = z.cid AND c.hour = h.hour)
SELECT k.cid, timezone('UTC', k.hour) AS hour, k.actual, (a.actual + b.actual + c.actual + d.actual) / 4.0 AS forecast
FROM known k
LEFT JOIN known a ON a.cid = k.cid AND a.hour = k.hour - INTERVAL 7 DAY
LEFT JOIN known b ON b.cid = k.cid AND b.hour = k.hour - INTERVAL 14 DAY
LEFT JOIN known c ON c.cid = k.cid AND c.hour = k.hour - INTERVAL 21 DAY
LEFT JOIN known d ON d.cid = k.cid AND d.hour = k.hour - INTERVAL 28 DAY"""

RESCORED_FEED = f"""WITH m AS (
  SELECT DISTINCT ON (topic, partition, "offset") topic, partition, "offset", value FROM enriched_messages),
fields AS (
  SELECT topic, partition, "offset", json_extract_string(v, '$.dt') AS dt, json_extract_string(v, '$.base') AS base,
         CASE WHEN json_type(v, '$.lat') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(v, '$.lat') AS DOUBLE) END AS lat,
         CASE WHEN json_type(v, '$.lon') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(v, '$.lon') AS DOUBLE) END AS lon,
         TRY_CAST(json_extract(v, '$.cid') AS INTEGER) AS old_cid,
         TRY_CAST(json_extract(v, '$.clat') AS DOUBLE) AS old_clat, TRY_CAST(json_extract(v, '$.clon') AS DOUBLE) AS old_clon
  FROM (SELECT *, CASE WHEN json_valid(value) THEN CAST(value AS JSON) END AS v FROM m) WHERE v IS NOT NULL)
SELECT f.topic, f.partition, f."offset", z.cid, f.dt, f.lat, f.lon, f.base, z.clat, z.clon, f.old_cid,
       NOT coalesce(f.old_cid = z.cid AND abs(f.old_clat - z.clat) <= 1e-9 AND abs(f.old_clon - z.clon) <= 1e-9, false) AS changed
FROM fields f, LATERAL (
  SELECT CAST(cid AS INTEGER) AS cid, clat, clon, (f.lat - clat) * (f.lat - clat) + (f.lon - clon) * (f.lon - clon) AS d2
  FROM zone_centres ORDER BY d2, cid LIMIT 1) z
WHERE f.lat IS NOT NULL AND f.lon IS NOT NULL"""

INTAKE_PICKUPS = f"""WITH {_clean('pickup_messages', 'topic, partition, "offset", timestamp', False)}
SELECT dt, lat, lon, base, count(DISTINCT (topic, partition, "offset")) AS messages, min(timestamp) AS first_seen
FROM good GROUP BY dt, lat, lon, base"""

LIVE_ZONE_DEMAND = f"""WITH {_strict('pickup_messages', 'timestamp')},
{_assign_parsed('g.timestamp')},
live AS (
  SELECT date_trunc('hour', try_strptime(dt, '%Y-%m-%d %H:%M:%S')) AS hour, cid, count(*) AS count FROM enriched
  WHERE regexp_full_match(dt, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') AND try_strptime(dt, '%Y-%m-%d %H:%M:%S') IS NOT NULL
  GROUP BY 1, 2),
{_ASSIGNED},
past AS (SELECT hour({_UTC}) AS h, prediction AS cid, count(*) AS n FROM assigned WHERE dt IS NOT NULL GROUP BY 1, 2),
totals AS (SELECT h, sum(n) AS total FROM past GROUP BY h),
shares AS (
  SELECT l.hour, l.cid, l.count, l.count / sum(l.count) OVER (PARTITION BY l.hour) AS share,
         CASE WHEN t.total IS NOT NULL THEN coalesce(p.n, 0) / t.total END AS usual
  FROM live l LEFT JOIN totals t ON t.h = hour(l.hour) LEFT JOIN past p ON p.h = hour(l.hour) AND p.cid = l.cid)
SELECT timezone('UTC', hour) AS hour, cid, count, share, usual, share / nullif(usual, 0) AS lift FROM shares"""

HOT_AREAS = f"""WITH RECURSIVE {_VALID},
cells AS (SELECT {_cell('lat', 1000000)} AS y, {_cell('lon', 1000000)} AS x, count(*) AS n FROM valid WHERE NOT (lat = 0 AND lon = 0) GROUP BY 1, 2),
busy AS (SELECT * FROM cells WHERE 500 * n >= (SELECT sum(n) FROM cells)),
linked AS (
  SELECT y, x, y AS y0, x AS x0 FROM busy
  UNION SELECT b.y, b.x, l.y0, l.x0 FROM linked l JOIN busy b ON abs(b.y - l.y) <= 1 AND abs(b.x - l.x) <= 1),
named AS (SELECT y, x, min((y0, x0)) AS first FROM linked GROUP BY y, x),
sums AS (SELECT first, sum(n) AS total FROM named JOIN busy USING (y, x) GROUP BY first),
numbered AS (SELECT *, row_number() OVER (ORDER BY total DESC, first) AS area FROM sums)
SELECT b.y AS cell_y, b.x AS cell_x, b.n AS count, CAST(s.area AS INTEGER) AS area, CAST(s.total AS BIGINT) AS area_count
FROM busy b JOIN named USING (y, x) JOIN numbered s USING (first)"""
