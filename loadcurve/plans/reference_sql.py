"""Reference SQL, for DuckDB, stating what the reports return.

Each constant is a complete DuckDB query over views named like the stored
tables (``grid_readings``, ``landing_lines``, ``fetch_manifests``,
``fetch_pages``), written independently of the Spark operators so the two
can be compared.  ``REFERENCE_SQL`` maps report names to them.

Reports over the cleaned readings have no SQL here; their tests work the
answers out from the rows in plain Python.
"""

from __future__ import annotations


_VALID = ("(period IS NOT NULL AND regexp_full_match(period, '\\d{4}-\\d{2}-\\d{2}T\\d{2}')"
          " AND try_strptime(period, '%Y-%m-%dT%H') IS NOT NULL)")

_HOUR = "(strptime(period, '%Y-%m-%dT%H') AT TIME ZONE 'UTC')"

INVALID_PERIOD_ROWS = f"SELECT * FROM grid_readings WHERE type = 'D' AND NOT {_VALID}"

_PLACED = f"""placed AS (
  SELECT *, {_HOUR} AS hour FROM grid_readings
  WHERE type = 'D' AND respondent IS NOT NULL AND {_VALID}
)"""

DUPLICATE_DELIVERIES = f"""WITH {_PLACED},
per_hour AS (
  SELECT respondent, hour, count(*) AS rows,
         count(DISTINCT coalesce('v' || value, 'n')) AS vals
  FROM placed GROUP BY ALL
),
d AS (SELECT respondent, count(*) AS distinct_rows FROM (
        SELECT DISTINCT period, respondent, respondent_name, type, type_name, value,
               value_units, _rescued_data, _source_file, _ingested_at FROM placed)
      GROUP BY 1)
SELECT p.respondent AS region_code, sum(rows)::BIGINT AS rows, count(*)::BIGINT AS hours,
       (sum(rows) - count(*))::BIGINT AS duplicate_rows,
       (sum(rows) - any_value(d.distinct_rows))::BIGINT AS exact_repeats,
       (count(*) FILTER (WHERE vals >= 2))::BIGINT AS conflicting_hours
FROM per_hour p JOIN d USING (respondent) GROUP BY p.respondent"""

REGION_NAME_CHANGES = f"""WITH {_PLACED},
pairs AS (
  SELECT respondent, respondent_name, count(*)::BIGINT AS rows,
         min(hour) AS first_hour_utc, max(hour) AS last_hour_utc
  FROM placed GROUP BY respondent, respondent_name
)
SELECT respondent AS region_code, respondent_name AS region_name, rows,
       first_hour_utc, last_hour_utc
FROM pairs WHERE respondent IN (
  SELECT respondent FROM pairs GROUP BY respondent HAVING count(*) >= 2)"""

INGEST_LAG_PROFILE = f"""WITH {_PLACED},
lagged AS (SELECT *, floor((epoch(_ingested_at) - epoch(hour)) / 3600)::BIGINT AS lag
           FROM placed),
per_hour AS (
  SELECT respondent, hour, count(*) AS rows, count(DISTINCT _ingested_at) AS loads,
         min(_ingested_at) AS first_load, min(lag) AS min_lag, max(lag) AS max_lag
  FROM lagged GROUP BY ALL
),
reg AS (SELECT respondent, min(first_load) AS region_first FROM per_hour GROUP BY 1)
SELECT respondent AS region_code, sum(rows)::BIGINT AS rows, count(*)::BIGINT AS hours,
       min(min_lag) AS min_lag_hours, max(max_lag) AS max_lag_hours,
       (count(*) FILTER (WHERE loads >= 2))::BIGINT AS hours_redelivered,
       (count(*) FILTER (WHERE first_load > region_first))::BIGINT AS hours_late
FROM per_hour JOIN reg USING (respondent) GROUP BY respondent"""

LANDING_PROFILE = """SELECT respondent AS region, count(*)::BIGINT AS rows_landed,
       min(period) AS first_hour_utc, max(period) AS last_hour_utc
FROM grid_readings GROUP BY respondent ORDER BY region NULLS FIRST"""

RESCUE_AUDIT = """SELECT count(*)::BIGINT AS rows_total,
       (count(*) FILTER (WHERE _rescued_data IS NOT NULL))::BIGINT AS rows_rescued,
       count(DISTINCT _source_file)::BIGINT AS source_files
FROM grid_readings"""

RESCUED_SAMPLE = """SELECT _source_file, _rescued_data FROM grid_readings
WHERE _rescued_data IS NOT NULL ORDER BY _source_file, _rescued_data LIMIT 20"""

# Landing files and the fetch log.
LANDING_INVENTORY = """SELECT path, regexp_extract(path, '([^/]*)$', 1) AS file_name,
       count(*)::BIGINT AS lines, sum(octet_length(encode(line)) + 1)::BIGINT AS bytes,
       regexp_extract(regexp_extract(path, '([^/]*)$', 1), '^region_demand_(.+)\\.json$', 1) <> ''
         AS is_region_file,
       nullif(regexp_extract(regexp_extract(path, '([^/]*)$', 1),
                             '^region_demand_(.+)\\.json$', 1), '') AS region
FROM landing_lines GROUP BY path"""

FETCH_RETRY_SUMMARY = """SELECT run_id, respondent AS region, http_status,
       count(*)::BIGINT AS attempts, count(DISTINCT page_offset)::BIGINT AS pages,
       min(requested_at) AS first_at, max(requested_at) AS last_at
FROM fetch_pages GROUP BY ALL"""

SHORT_FETCH_PAGES = """SELECT request_id, run_id, respondent AS region, page_offset,
       coalesce(len(data), 0)::BIGINT AS records, page_length AS expected,
       (page_length - coalesce(len(data), 0))::BIGINT AS rows_lost
FROM fetch_pages
WHERE http_status = 200 AND regexp_full_match(trim(api_total), '[+-]?\\d+')
  AND coalesce(len(data), 0) < page_length
  AND page_offset + page_length < CAST(trim(api_total) AS BIGINT)"""

FETCH_FAILURES = """SELECT run_id, respondent AS region, page_offset, count(*)::BIGINT AS attempts,
       arg_max(http_status, (attempt, requested_at, request_id)) AS last_status,
       bool_and(http_status IN (429, 500, 502, 503, 504, 599)) AS retryable,
       arg_max(requested_at, (attempt, requested_at, request_id)) AS gave_up_at
FROM fetch_pages GROUP BY run_id, respondent, page_offset
HAVING count(*) FILTER (WHERE http_status = 200) = 0"""

FETCH_MANIFEST = """WITH taken AS (
  SELECT run_id, respondent, page_offset,
         arg_max(api_total, (attempt, requested_at, request_id)) AS api_total,
         arg_max(data, (attempt, requested_at, request_id)) AS data
  FROM fetch_pages WHERE http_status = 200 GROUP BY ALL
),
s AS (
  SELECT run_id, respondent, sum(coalesce(len(data), 0)) AS rows,
         count(*) FILTER (WHERE len(data) > 0) AS pages,
         arg_max(api_total, page_offset) AS total_text,
         arg_min(data[1].period, page_offset) FILTER (WHERE len(data) > 0) AS first_period,
         arg_max(data[-1].period, page_offset) FILTER (WHERE len(data) > 0) AS last_period
  FROM taken GROUP BY ALL
),
req AS (SELECT DISTINCT run_id, respondent FROM fetch_pages),
j AS (
  SELECT req.run_id, req.respondent AS region, coalesce(s.rows, 0)::BIGINT AS rows,
         CASE WHEN regexp_full_match(trim(s.total_text), '[+-]?\\d+')
              THEN CAST(trim(s.total_text) AS BIGINT) END AS api_total,
         coalesce(s.pages, 0)::BIGINT AS pages, s.first_period, s.last_period
  FROM req LEFT JOIN s USING (run_id, respondent)
)
SELECT *, coalesce(api_total IS NOT NULL AND rows = api_total, false) AS complete FROM j"""

RECONCILE_MANIFEST = """WITH e AS (
  SELECT run_id, r.region, r.rows, r.api_total
  FROM (SELECT run_id, unnest(regions) AS r FROM fetch_manifests)
),
files AS (
  SELECT path, regexp_extract(path, '/region_demand_([^/]+)\\.json$', 1) AS region,
         count(*) FILTER (WHERE NOT regexp_full_match(line, '\\s*')) AS rows_landed
  FROM landing_lines
  WHERE regexp_matches(path, '/region_demand_[^/]+\\.json$') GROUP BY path
),
landed AS (
  SELECT m.run_id, f.region, sum(f.rows_landed) AS rows_landed
  FROM files f JOIN (SELECT DISTINCT run_id FROM fetch_manifests) m
    ON contains(f.path, '/' || m.run_id || '/')
  GROUP BY ALL
)
SELECT coalesce(l.run_id, e.run_id) AS run_id, coalesce(l.region, e.region) AS region,
       coalesce(l.rows_landed, 0)::BIGINT AS rows_landed, e.rows, e.api_total,
       coalesce(coalesce(l.rows_landed, 0) = e.rows AND e.rows = e.api_total, false) AS matches
FROM landed l FULL JOIN e ON l.run_id = e.run_id AND l.region = e.region"""

REFERENCE_SQL = {
    "invalid_period_rows": INVALID_PERIOD_ROWS,
    "duplicate_deliveries": DUPLICATE_DELIVERIES,
    "region_name_changes": REGION_NAME_CHANGES,
    "ingest_lag_profile": INGEST_LAG_PROFILE,
    "landing_profile": LANDING_PROFILE,
    "rescue_audit": RESCUE_AUDIT,
    "rescued_sample": RESCUED_SAMPLE,
    "landing_inventory": LANDING_INVENTORY,
    "fetch_retry_summary": FETCH_RETRY_SUMMARY,
    "short_fetch_pages": SHORT_FETCH_PAGES,
    "fetch_failures": FETCH_FAILURES,
    "fetch_manifest": FETCH_MANIFEST,
    "reconcile_manifest": RECONCILE_MANIFEST,
}
