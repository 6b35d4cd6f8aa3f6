"""DuckDB statements stating what each ready-made query returns, used to check the Spark plans.

Each constant is a complete statement over the tables registered as views under their own
names, with the defaults of :mod:`slicekeeper.queries.defaults` written in (as of
2025-07-01).  The shared common table expressions below are plain SQL text.
"""

# Shared expressions: distinct inventory, pattern matches, policy cutoffs, worklist, live
# slices of the three payload tables (call records by st_date, rates by valid_to, logs by
# the UTC day of logged_at), due and held slices.
_BASE = r"""
WITH
inv AS (SELECT DISTINCT schema_name, table_name FROM table_inventory),
pairs AS (
  SELECT i.schema_name, i.table_name, p.policy_id, p.entity, p.keep_days, p.parent_query,
         p.name_date_regex, p.name_date_format, p.age, p.age_unit, p.table_pattern
  FROM inv i JOIN policies p ON i.schema_name = p.schema_name AND regexp_matches(i.table_name, p.table_pattern)
),
cut AS (
  SELECT policy_id, CAST(CASE age_unit
      WHEN 'DAY' THEN DATE '2025-07-01' - to_days(age)
      WHEN 'MONTH' THEN DATE '2025-07-01' - to_months(age)
      WHEN 'YEAR' THEN DATE '2025-07-01' - to_months(12 * age) END AS DATE) AS cutoff
  FROM policies
),
named AS (
  SELECT schema_name, table_name, policy_id,
    CAST(CASE name_date_format
      WHEN 'yyyyMMdd' THEN try_strptime(regexp_extract(table_name, name_date_regex, 0), '%Y%m%d')
      WHEN 'yyyyMM' THEN try_strptime(regexp_extract(table_name, name_date_regex, 0), '%Y%m')
      WHEN 'yyyy' THEN try_strptime(regexp_extract(table_name, name_date_regex, 0), '%Y') END AS DATE) AS name_date,
    CAST(CASE age_unit
      WHEN 'DAY' THEN ref - to_days(age)
      WHEN 'MONTH' THEN ref - to_months(age)
      WHEN 'YEAR' THEN ref - to_months(12 * age) END AS DATE) AS cutoff
  FROM (SELECT *, CASE WHEN lower(name_date_format) LIKE '%d%' THEN DATE '2025-07-01'
                       ELSE CAST(date_trunc('month', DATE '2025-07-01') AS DATE) END AS ref
        FROM pairs WHERE entity = 'table' AND parent_query IS NULL)
),
by_name AS (SELECT * FROM named WHERE name_date < cutoff),
by_query AS (
  SELECT DISTINCT p.schema_name, printf('%s_%d_%d_cdr', i.kind, i.carrier_id, i.invoice_id) AS table_name,
         p.policy_id, c.cutoff
  FROM policies p JOIN cut c USING (policy_id)
  JOIN invoices i ON i.kind = replace(p.schema_name, 'billing_', '') AND i.invoice_date < c.cutoff
  WHERE p.entity = 'table' AND p.parent_query IS NOT NULL
    AND EXISTS (SELECT 1 FROM inv WHERE inv.schema_name = p.schema_name
                AND inv.table_name = printf('%s_%d_%d_cdr', i.kind, i.carrier_id, i.invoice_id))
),
sel AS (
  SELECT schema_name, table_name, policy_id FROM pairs WHERE entity = 'record'
  UNION ALL SELECT schema_name, table_name, policy_id FROM by_name
  UNION ALL SELECT schema_name, table_name, policy_id FROM by_query
),
work AS (
  SELECT w.schema_name, w.table_name, p.policy_id, p.entity, p.date_col, c.cutoff,
         p.keep_days >= 0 AS do_backup, p.template, p.hold_days, p.keep_days
  FROM (SELECT schema_name, table_name, min(policy_id) AS policy_id FROM sel GROUP BY ALL) w
  JOIN policies p USING (policy_id) JOIN cut c USING (policy_id)
),
live AS (
  SELECT schema_name, table_name, 'st_date' AS date_col, st_date AS content_date FROM call_records
  UNION ALL SELECT schema_name, table_name, 'valid_to', valid_to FROM rates
  UNION ALL SELECT schema_name, table_name, 'logged_at', CAST(timezone('UTC', logged_at) AS DATE) FROM app_logs
),
cnt AS (SELECT schema_name, table_name, date_col, content_date, count(*) AS rows FROM live GROUP BY ALL),
due AS (
  SELECT c.schema_name, c.table_name, c.content_date, c.rows, w.policy_id, w.cutoff, w.keep_days,
         w.entity, w.template, c.date_col
  FROM cnt c JOIN work w USING (schema_name, table_name, date_col) WHERE c.content_date < w.cutoff
),
mq AS (
  SELECT *, CASE WHEN table_name LIKE '"%"' THEN substr(table_name, 2, length(table_name) - 2)
                 ELSE table_name END AS bare_name
  FROM manifest
),
held AS (
  SELECT DISTINCT m.schema_name, m.bare_name AS table_name, m.content_date
  FROM mq m JOIN policies p USING (policy_id)
  WHERE m.restored_at IS NOT NULL AND p.hold_days IS NOT NULL
    AND CAST(timezone('UTC', m.restored_at) AS DATE) + p.hold_days >= DATE '2025-07-01'
),
unheld AS (
  SELECT * FROM due d WHERE NOT EXISTS (
    SELECT 1 FROM held h WHERE h.schema_name = d.schema_name AND h.table_name = d.table_name
      AND h.content_date = d.content_date)
),
split AS (
  SELECT path, length,
         regexp_extract(path, '^/srv/archive/([^/]+)/([^/]+)/([^/]+)$', 1) AS s,
         regexp_extract(path, '^/srv/archive/([^/]+)/([^/]+)/([^/]+)$', 2) AS folder,
         regexp_extract(path, '^/srv/archive/([^/]+)/([^/]+)/([^/]+)$', 3) AS f
  FROM archive_files
),
scanned AS (
  SELECT path, length, s AS schema_name, CAST(try_strptime(folder, '%Y%m%d') AS DATE) AS content_date,
         split_part(f, '.', 1) AS table_name
  FROM split
  WHERE regexp_matches(folder, '^[0-9]{8}$') AND try_strptime(folder, '%Y%m%d') IS NOT NULL AND f LIKE '%.%'
),
arch AS (SELECT * FROM unheld WHERE keep_days >= 0),
live_total AS (
  SELECT c.schema_name, c.table_name, sum(c.rows) AS total
  FROM cnt c JOIN work w USING (schema_name, table_name, date_col) GROUP BY ALL
)
"""

MATCH_TABLES = _BASE + """
SELECT schema_name, table_name, policy_id, entity, keep_days >= 0 AS do_backup FROM pairs
"""

DUE_BY_NAME = _BASE + """
SELECT schema_name, table_name, policy_id, name_date, cutoff FROM by_name
"""

DUE_BY_QUERY = _BASE + """
SELECT schema_name, table_name, policy_id, cutoff FROM by_query
"""

DUE_TABLES = _BASE + """
SELECT schema_name, table_name, policy_id, entity, date_col, cutoff, do_backup, template, hold_days FROM work
"""

DUE_DAYS = _BASE + """
SELECT schema_name, table_name, policy_id, content_date FROM due
"""

APPLY_RESTORE_HOLD = _BASE + """
SELECT schema_name, table_name, policy_id, content_date FROM unheld
"""

SCAN_DUE_ROWS = _BASE + """
SELECT r.*, r.st_date AS content_date, u.policy_id
FROM call_records r JOIN unheld u
  ON u.date_col = 'st_date' AND r.schema_name = u.schema_name AND r.table_name = u.table_name
 AND r.st_date = u.content_date
"""

POLICY_DUE_COUNTS = _BASE + """
SELECT p.policy_id, p.entity, CAST(count(w.table_name) AS BIGINT) AS tables_due
FROM policies p LEFT JOIN work w ON w.policy_id = p.policy_id GROUP BY ALL
"""

OVERLAPPING_POLICY_MATCHES = _BASE + """
SELECT schema_name, table_name, policy_id,
       policy_id = min(policy_id) OVER (PARTITION BY schema_name, table_name) AS wins
FROM pairs
QUALIFY count(*) OVER (PARTITION BY schema_name, table_name) >= 2
"""

UNMATCHED_TABLES = _BASE + """
SELECT i.schema_name, i.table_name FROM inv i
WHERE i.schema_name IN (SELECT schema_name FROM policies)
  AND NOT EXISTS (SELECT 1 FROM pairs p WHERE p.schema_name = i.schema_name AND p.table_name = i.table_name)
"""

SLICE_MANIFEST = _BASE + """
SELECT policy_id, schema_name, table_name, content_date, entity = 'table' AS whole_table,
       '/srv/archive/' || schema_name || '/' || strftime(content_date, '%Y%m%d') || '/' || table_name || '.backup.gz' AS path,
       rows AS content_rows, TIMESTAMPTZ '2025-07-01 00:00:00+00' AS archived_at, template
FROM arch
"""

UPSERT_MANIFEST = _BASE + """,
new AS (
  SELECT policy_id, schema_name, table_name, content_date, entity = 'table' AS whole_table,
         '/srv/archive/' || schema_name || '/' || strftime(content_date, '%Y%m%d') || '/' || table_name || '.backup.gz' AS path,
         rows AS content_rows, TIMESTAMPTZ '2025-07-01 00:00:00+00' AS archived_at, template
  FROM arch
),
old AS (
  SELECT * EXCLUDE (table_name, bare_name), bare_name AS table_name FROM mq
  QUALIFY row_number() OVER (PARTITION BY schema_name, bare_name, content_date ORDER BY archived_at DESC, content_rows DESC) = 1
),
j AS (
  SELECT o.policy_id AS o_policy_id, o.whole_table AS o_whole_table, o.path AS o_path, o.content_rows AS o_rows,
         o.archived_at AS o_archived_at, o.restored_at AS o_restored_at, o.deleted_at AS o_deleted_at,
         o.template AS o_template, o.run_ids AS o_run_ids, n.*, o.schema_name AS o_schema,
         coalesce(o.schema_name, n.schema_name) AS k_schema, coalesce(o.table_name, n.table_name) AS k_table,
         coalesce(o.content_date, n.content_date) AS k_date
  FROM old o FULL JOIN new n
    ON o.schema_name = n.schema_name AND o.table_name = n.table_name AND o.content_date = n.content_date
)
SELECT
  CASE WHEN o_schema IS NOT NULL THEN o_policy_id ELSE policy_id END AS policy_id,
  k_schema AS schema_name, k_table AS table_name, k_date AS content_date,
  CASE WHEN o_schema IS NOT NULL THEN o_whole_table ELSE whole_table END AS whole_table,
  CASE WHEN o_schema IS NOT NULL THEN o_path ELSE path END AS path,
  CASE WHEN o_schema IS NULL THEN content_rows
       WHEN schema_name IS NULL THEN o_rows
       WHEN list_contains(o_run_ids, 'run-20250701') THEN o_rows
       WHEN o_restored_at >= o_archived_at OR o_deleted_at IS NOT NULL THEN content_rows
       ELSE o_rows + content_rows END AS content_rows,
  CASE WHEN schema_name IS NOT NULL THEN archived_at ELSE o_archived_at END AS archived_at,
  o_restored_at AS restored_at,
  CASE WHEN schema_name IS NOT NULL THEN NULL ELSE o_deleted_at END AS deleted_at,
  CASE WHEN schema_name IS NOT NULL THEN template ELSE o_template END AS template,
  CASE WHEN o_schema IS NULL THEN ['run-20250701']
       WHEN schema_name IS NULL THEN o_run_ids
       WHEN list_contains(o_run_ids, 'run-20250701') THEN o_run_ids
       ELSE list_append(o_run_ids, 'run-20250701') END AS run_ids
FROM j
"""

ARCHIVE_RUN = _BASE + """
SELECT policy_id, schema_name, table_name, content_date, rows AS content_rows, 'archived' AS status FROM arch
"""

ARCHIVE_DRY_RUN = ARCHIVE_RUN

RESUME_ARCHIVE_RUN = ARCHIVE_RUN

ARCHIVE_STREAM = _BASE + """
SELECT policy_id, schema_name, table_name, content_date, rows AS content_rows FROM arch WHERE date_col = 'st_date'
"""

EXPORT_SLICES = _BASE + """
SELECT schema_name, table_name, content_date, rows AS rows_written FROM unheld WHERE date_col = 'st_date'
"""

EXPORT_SLICES_CSV = _BASE + """
SELECT u.schema_name, u.table_name, u.content_date,
       CASE WHEN max(CASE WHEN 'NULL' IN (r.a_number, r.b_number, r.currency, r.trunk_in, r.route_class, r.cdr_raw)
                          THEN 1 ELSE 0 END) = 1 THEN 'refused_null_literal' ELSE 'written' END AS status,
       CASE WHEN max(CASE WHEN 'NULL' IN (r.a_number, r.b_number, r.currency, r.trunk_in, r.route_class, r.cdr_raw)
                          THEN 1 ELSE 0 END) = 1 THEN 0 ELSE count(*) END AS rows_written
FROM unheld u JOIN call_records r
  ON u.date_col = 'st_date' AND r.schema_name = u.schema_name AND r.table_name = u.table_name AND r.st_date = u.content_date
GROUP BY ALL
"""

PURGE_ARCHIVED = _BASE + """
SELECT r.* FROM call_records r
WHERE NOT EXISTS (SELECT 1 FROM arch a WHERE a.date_col = 'st_date' AND a.schema_name = r.schema_name
                  AND a.table_name = r.table_name AND a.content_date = r.st_date)
"""

RETIRE_TABLES = _BASE + """,
rm AS (SELECT schema_name, table_name, sum(rows) AS gone FROM arch GROUP BY ALL)
SELECT w.schema_name, w.table_name, w.policy_id, CAST(coalesce(l.total, 0) AS BIGINT) AS live_rows
FROM work w LEFT JOIN live_total l USING (schema_name, table_name) LEFT JOIN rm r USING (schema_name, table_name)
WHERE w.entity = 'table' AND w.keep_days >= 0 AND coalesce(l.total, 0) = coalesce(r.gone, 0)
"""

PURGE_UNARCHIVED = _BASE + """
SELECT r.* FROM rates r
WHERE NOT EXISTS (SELECT 1 FROM work w WHERE w.entity = 'record' AND w.keep_days < 0 AND w.date_col = 'valid_to'
                  AND w.schema_name = r.schema_name AND w.table_name = r.table_name AND r.valid_to < w.cutoff)
"""

DELETE_ONLY_RUN = _BASE + """,
d AS (SELECT * FROM due WHERE keep_days < 0),
rm AS (SELECT schema_name, table_name, sum(rows) AS gone FROM d GROUP BY ALL),
ret AS (
  SELECT w.schema_name, w.table_name FROM work w
  LEFT JOIN live_total l USING (schema_name, table_name) LEFT JOIN rm r USING (schema_name, table_name)
  WHERE w.entity = 'table' AND w.keep_days < 0 AND coalesce(l.total, 0) = coalesce(r.gone, 0)
)
SELECT d.policy_id, d.schema_name, d.table_name, d.content_date, d.rows AS rows_deleted,
       EXISTS (SELECT 1 FROM ret WHERE ret.schema_name = d.schema_name AND ret.table_name = d.table_name) AS table_retired
FROM d
"""

LATE_ROWS_AFTER_ARCHIVE = _BASE + """
SELECT l.schema_name, l.table_name, l.content_date, m.content_rows AS archived_rows, l.live_rows, l.last_ingested_at
FROM (SELECT schema_name, table_name, st_date AS content_date, count(*) AS live_rows, max(ingested_at) AS last_ingested_at
      FROM call_records WHERE st_date IS NOT NULL GROUP BY ALL) l
JOIN mq m ON m.deleted_at IS NULL AND m.schema_name = l.schema_name AND m.bare_name = l.table_name
         AND m.content_date = l.content_date
"""

NAME_DATE_MISMATCH_ROWS = _BASE + """,
nd AS (
  SELECT DISTINCT schema_name, table_name,
    CAST(CASE name_date_format
      WHEN 'yyyyMMdd' THEN try_strptime(regexp_extract(table_name, name_date_regex, 0), '%Y%m%d') END AS DATE) AS name_date
  FROM pairs WHERE schema_name = 'rater_out' AND lower(name_date_format) LIKE '%d%'
)
SELECT c.schema_name, c.table_name, nd.name_date, c.st_date, count(*) AS rows
FROM call_records c JOIN nd USING (schema_name, table_name)
WHERE nd.name_date IS NOT NULL AND (c.st_date IS NULL OR c.st_date <> nd.name_date)
GROUP BY ALL
"""

LIVE_SLICE_COUNTS = """
SELECT schema_name, table_name, st_date, count(*) AS rows, count(DISTINCT call_id) AS distinct_calls,
       min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at
FROM call_records GROUP BY ALL
"""

DUE_ROWS_BY_CARRIER = _BASE + """
SELECT r.carrier_id, count(*) AS rows, CAST(sum(r.duration_s) AS BIGINT) AS duration_s, sum(r.charge) AS charge
FROM call_records r JOIN unheld u
  ON u.date_col = 'st_date' AND r.schema_name = u.schema_name AND r.table_name = u.table_name AND r.st_date = u.content_date
GROUP BY r.carrier_id
"""

SELECT_RESTORABLE = _BASE + """
SELECT m.policy_id, m.schema_name, m.bare_name AS table_name, m.content_date, m.whole_table, m.path, m.content_rows,
       m.template, p.template AS current_template
FROM mq m JOIN policies p USING (policy_id)
WHERE m.deleted_at IS NULL AND m.content_date <= DATE '2025-07-01'
"""

TEMPLATE_DRIFT = _BASE + """,
tl AS (SELECT schema_name || '.' || template_name AS template, list(DISTINCT column_name) AS cols
       FROM template_columns GROUP BY ALL),
d AS (
  SELECT m.schema_name, m.bare_name AS table_name, m.content_date, m.template,
         json_extract_string(m.schema_json, '$[*].name') AS arch, coalesce(tl.cols, []::VARCHAR[]) AS tpl
  FROM mq m LEFT JOIN tl USING (template) WHERE m.deleted_at IS NULL AND m.template IS NOT NULL
),
r AS (
  SELECT schema_name, table_name, content_date, template,
         list_sort(list_distinct(list_filter(tpl, lambda x: NOT list_contains(arch, x)))) AS added_columns,
         list_sort(list_distinct(list_filter(arch, lambda x: NOT list_contains(tpl, x)))) AS removed_columns
  FROM d
)
SELECT * FROM r WHERE len(added_columns) > 0 OR len(removed_columns) > 0
"""

HELD_SLICES = _BASE + """
SELECT m.policy_id, m.schema_name, m.bare_name AS table_name, m.content_date, m.restored_at,
       CAST(timezone('UTC', m.restored_at) AS DATE) + p.hold_days + 1 AS free_on
FROM mq m JOIN policies p USING (policy_id)
WHERE m.restored_at IS NOT NULL AND p.hold_days IS NOT NULL
  AND CAST(timezone('UTC', m.restored_at) AS DATE) + p.hold_days >= DATE '2025-07-01'
"""

SCAN_ARCHIVE_FILES = _BASE + """
SELECT path, length, schema_name, content_date, table_name FROM scanned
"""

EXPIRE_ARCHIVES = _BASE + """
SELECT DISTINCT s.path, m.policy_id, s.schema_name, s.table_name, s.content_date
FROM scanned s
JOIN mq m ON m.deleted_at IS NULL AND m.schema_name = s.schema_name AND m.bare_name = s.table_name
         AND m.content_date = s.content_date
JOIN policies p ON p.policy_id = m.policy_id AND p.keep_days > 0
WHERE DATE '2025-07-01' >= m.content_date + p.keep_days
"""

EXPIRE_RUN = _BASE + """
SELECT DISTINCT m.policy_id, m.schema_name, m.bare_name AS table_name, m.content_date, m.path,
       EXISTS (SELECT 1 FROM archive_files f WHERE f.path = m.path) AS file_present
FROM mq m JOIN policies p USING (policy_id)
WHERE m.deleted_at IS NULL AND p.keep_days > 0 AND DATE '2025-07-01' >= m.content_date + p.keep_days
"""

EXPIRY_FORECAST = """
SELECT m.policy_id, m.content_date + p.keep_days AS expire_on, count(*) AS slices,
       CAST(sum(m.content_rows) AS BIGINT) AS rows, CAST(coalesce(sum(f.length), 0) AS BIGINT) AS bytes
FROM manifest m JOIN policies p USING (policy_id)
LEFT JOIN (SELECT path, sum(length) AS length FROM archive_files GROUP BY path) f USING (path)
WHERE m.deleted_at IS NULL AND p.keep_days > 0
  AND m.content_date + p.keep_days > DATE '2025-07-01' AND m.content_date + p.keep_days <= DATE '2025-07-01' + 90
GROUP BY ALL
"""

RETENTION_BREACHES = """
SELECT m.policy_id, m.schema_name, m.table_name, m.content_date, p.keep_days, m.deleted_at,
       CASE WHEN p.keep_days > 0 THEN CAST(date_diff('day', CAST(timezone('UTC', m.deleted_at) AS DATE),
                                                     m.content_date + p.keep_days) AS INTEGER) END AS days_early
FROM manifest m JOIN policies p USING (policy_id)
WHERE m.deleted_at IS NOT NULL
  AND (p.keep_days = 0 OR (p.keep_days > 0 AND CAST(timezone('UTC', m.deleted_at) AS DATE) < m.content_date + p.keep_days))
"""

STORAGE_USAGE_BY_SCHEMA_MONTH = _BASE + """,
f AS (SELECT schema_name, CAST(date_trunc('month', content_date) AS DATE) AS content_month, count(*) AS files,
             sum(length) AS bytes FROM scanned GROUP BY ALL),
ms AS (SELECT schema_name, CAST(date_trunc('month', content_date) AS DATE) AS content_month, count(*) AS slices,
              sum(content_rows) AS rows FROM manifest WHERE deleted_at IS NULL GROUP BY ALL)
SELECT coalesce(f.schema_name, ms.schema_name) AS schema_name, coalesce(f.content_month, ms.content_month) AS content_month,
       CAST(coalesce(files, 0) AS BIGINT) AS files, CAST(coalesce(bytes, 0) AS BIGINT) AS bytes,
       CAST(coalesce(slices, 0) AS BIGINT) AS slices, CAST(coalesce(rows, 0) AS BIGINT) AS rows
FROM f FULL JOIN ms ON f.schema_name = ms.schema_name AND f.content_month = ms.content_month
"""

STORAGE_RECONCILE = """
WITH l AS (SELECT path, max(length) AS length FROM archive_files GROUP BY path),
n AS (SELECT path, bool_or(deleted_at IS NULL) AS live_named FROM manifest GROUP BY path),
j AS (
  SELECT coalesce(l.path, n.path) AS path, l.path IS NOT NULL AS listed, n.path IS NOT NULL AS any_named,
         coalesce(n.live_named, false) AS live_named, l.length
  FROM l FULL JOIN n ON l.path = n.path
),
k AS (
  SELECT *, coalesce(regexp_matches(path, '^/srv/archive/[^/]+/[0-9]{8}/[^/]+[.]backup[.]gz$')
            AND try_strptime(regexp_extract(path, '^/srv/archive/[^/]+/([0-9]{8})/', 1), '%Y%m%d') IS NOT NULL, false) AS is_slice
  FROM j
)
SELECT path,
  CASE WHEN listed AND NOT is_slice THEN 'not_a_slice' WHEN live_named AND listed THEN 'ok'
       WHEN live_named THEN 'missing_file' WHEN listed AND any_named THEN 'stale_file'
       WHEN listed THEN 'orphan_file' ELSE 'tombstoned' END AS status,
  length
FROM k
"""

AVAILABLE_DATA = _BASE + """
SELECT schema_name, bare_name AS table_name, bool_or(whole_table) AS whole_table, min(content_date) AS content_min_date,
       max(content_date) AS content_max_date, CAST(sum(content_rows) AS BIGINT) AS content_rows,
       max(archived_at) AS archived_at, max(restored_at) AS restored_at
FROM mq WHERE deleted_at IS NULL GROUP BY schema_name, bare_name
"""

MANIFEST_INTEGRITY_ISSUES = _BASE + """,
mi AS (SELECT m.*, p.policy_id IS NOT NULL AS known, p.schema_name AS p_schema, p.keep_days
       FROM mq m LEFT JOIN policies p USING (policy_id))
SELECT DISTINCT schema_name, table_name, content_date, issue FROM (
  SELECT schema_name, table_name, content_date, 'quoted_name' AS issue FROM mi
    WHERE starts_with(table_name, '"') OR ends_with(table_name, '"')
  UNION ALL SELECT schema_name, table_name, content_date, 'stale_tombstone' FROM mi WHERE deleted_at < archived_at
  UNION ALL SELECT schema_name, table_name, content_date, 'tombstone_keep_forever' FROM mi
    WHERE deleted_at IS NOT NULL AND keep_days = 0
  UNION ALL SELECT schema_name, table_name, content_date, 'unknown_policy' FROM mi WHERE NOT known
  UNION ALL SELECT schema_name, table_name, content_date, 'schema_differs' FROM mi WHERE known AND schema_name <> p_schema
  UNION ALL SELECT schema_name, table_name, content_date, 'path_differs' FROM mi
    WHERE NOT ends_with(path, '/' || schema_name || '/' || strftime(content_date, '%Y%m%d') || '/' || bare_name || '.backup.gz')
  UNION ALL SELECT schema_name, table_name, content_date, 'bad_count' FROM mi WHERE content_rows <= 0
)
"""

NORMALIZE_MANIFEST = _BASE + """
SELECT policy_id, schema_name, bare_name AS table_name, content_date, whole_table, path, content_rows, archived_at,
       restored_at, CASE WHEN archived_at > deleted_at THEN NULL ELSE deleted_at END AS deleted_at,
       template, schema_json, run_ids
FROM mq
QUALIFY row_number() OVER (PARTITION BY schema_name, bare_name, content_date ORDER BY archived_at DESC, content_rows DESC) = 1
"""

ARCHIVE_LAG_BY_POLICY = """
SELECT policy_id, count(*) AS slices, CAST(min(lag) AS INTEGER) AS min_lag, CAST(max(lag) AS INTEGER) AS max_lag,
       avg(lag) AS avg_lag
FROM (SELECT policy_id, date_diff('day', content_date, CAST(timezone('UTC', archived_at) AS DATE)) AS lag FROM manifest)
GROUP BY policy_id
"""

POLICY_OVERVIEW = _BASE + """
SELECT p.policy_id, p.schema_name, p.entity, p.keep_days, s.enabled, s.kind,
       (SELECT count(*) FROM pairs x WHERE x.policy_id = p.policy_id) AS live_tables,
       (SELECT count(*) FROM manifest m WHERE m.policy_id = p.policy_id AND m.deleted_at IS NULL) AS archived_slices,
       (SELECT CAST(coalesce(sum(content_rows), 0) AS BIGINT) FROM manifest m
         WHERE m.policy_id = p.policy_id AND m.deleted_at IS NULL) AS archived_rows,
       (SELECT count(*) FROM manifest m WHERE m.policy_id = p.policy_id AND m.deleted_at IS NOT NULL) AS expired_slices
FROM policies p LEFT JOIN schedules s USING (policy_id)
"""

INVOICE_ARCHIVE_STATUS = _BASE + """,
ic AS (SELECT *, 'billing_' || kind AS s_name, printf('%s_%d_%d_cdr', kind, carrier_id, invoice_id) AS t_name FROM invoices),
st AS (
  SELECT i.invoice_id, i.kind, i.t_name AS table_name,
    EXISTS (SELECT 1 FROM inv WHERE inv.schema_name = i.s_name AND inv.table_name = i.t_name) AS in_inventory,
    (SELECT count(*) FROM call_records c WHERE c.schema_name = i.s_name AND c.table_name = i.t_name) AS live_rows,
    (SELECT count(*) FROM mq m WHERE m.deleted_at IS NULL AND m.schema_name = i.s_name AND m.bare_name = i.t_name) AS archived_slices,
    (SELECT CAST(coalesce(sum(content_rows), 0) AS BIGINT) FROM mq m
      WHERE m.deleted_at IS NULL AND m.schema_name = i.s_name AND m.bare_name = i.t_name) AS archived_rows
  FROM ic i
)
SELECT *, CASE WHEN in_inventory AND archived_slices > 0 THEN 'both' WHEN in_inventory THEN 'live'
               WHEN archived_slices > 0 THEN 'archived' ELSE 'none' END AS state
FROM st
"""

MISSING_CHILD_TABLES = _BASE + """
SELECT i.invoice_id, i.carrier_id, i.kind, printf('%s_%d_%d_cdr', i.kind, i.carrier_id, i.invoice_id) AS table_name,
       i.invoice_date
FROM invoices i
JOIN policies p ON p.entity = 'table' AND p.parent_query IS NOT NULL AND p.schema_name = 'billing_' || i.kind
JOIN cut c USING (policy_id)
WHERE i.invoice_date < c.cutoff
  AND NOT EXISTS (SELECT 1 FROM inv WHERE inv.schema_name = p.schema_name
                  AND inv.table_name = printf('%s_%d_%d_cdr', i.kind, i.carrier_id, i.invoice_id))
  AND NOT EXISTS (SELECT 1 FROM mq m WHERE m.schema_name = p.schema_name
                  AND m.bare_name = printf('%s_%d_%d_cdr', i.kind, i.carrier_id, i.invoice_id))
"""

ORPHAN_CHILD_TABLES = _BASE + """
SELECT DISTINCT x.schema_name, x.table_name,
       CAST(regexp_extract(x.table_name, '^([A-Za-z]+)_([0-9]+)_([0-9]+)_cdr$', 2) AS BIGINT) AS carrier_id,
       CAST(regexp_extract(x.table_name, '^([A-Za-z]+)_([0-9]+)_([0-9]+)_cdr$', 3) AS BIGINT) AS invoice_id
FROM pairs x
WHERE x.parent_query IS NOT NULL AND regexp_matches(x.table_name, '^([A-Za-z]+)_([0-9]+)_([0-9]+)_cdr$')
  AND NOT EXISTS (
    SELECT 1 FROM invoices i
    WHERE i.invoice_id = CAST(regexp_extract(x.table_name, '^([A-Za-z]+)_([0-9]+)_([0-9]+)_cdr$', 3) AS BIGINT)
      AND i.carrier_id = CAST(regexp_extract(x.table_name, '^([A-Za-z]+)_([0-9]+)_([0-9]+)_cdr$', 2) AS BIGINT)
      AND i.kind = regexp_extract(x.table_name, '^([A-Za-z]+)_([0-9]+)_([0-9]+)_cdr$', 1))
"""

DUE_VOLUME_BY_POLICY = _BASE + """
, taken AS (SELECT * FROM unheld WHERE keep_days >= 0 UNION ALL SELECT * FROM due WHERE keep_days < 0)
SELECT p.policy_id,
       (SELECT count(*) FROM work w WHERE w.policy_id = p.policy_id) AS tables_due,
       (SELECT count(*) FROM taken u WHERE u.policy_id = p.policy_id) AS slices_due,
       (SELECT CAST(coalesce(sum(rows), 0) AS BIGINT) FROM taken u WHERE u.policy_id = p.policy_id) AS rows_due
FROM policies p
"""

LARGEST_DUE_SLICES = _BASE + """
SELECT policy_id, rank, schema_name, table_name, content_date, rows FROM (
  SELECT policy_id, CAST(row_number() OVER (PARTITION BY policy_id
           ORDER BY rows DESC, schema_name, table_name, content_date) AS INTEGER) AS rank,
         schema_name, table_name, content_date, rows
  FROM unheld)
WHERE rank <= 10
"""

SCHEDULE_VALIDATION = """
SELECT policy_id, problem FROM (
  SELECT policy_id, 'kind_not_exact' AS problem FROM schedules WHERE kind NOT IN ('MONTH', 'WEEK')
  UNION ALL SELECT policy_id, 'day_out_of_range' FROM schedules
    WHERE CASE WHEN kind = 'MONTH' THEN len(list_filter(days, lambda d: (d < 1 OR d > 31) AND d <> -1)) > 0
               ELSE len(list_filter(days, lambda d: d < 1 OR d > 7)) > 0 END
  UNION ALL SELECT policy_id, 'empty_days' FROM schedules WHERE len(days) = 0
  UNION ALL SELECT policy_id, 'bad_time' FROM schedules
    WHERE start_s < 0 OR start_s > 86399 OR stop_s < 0 OR stop_s > 86399
  UNION ALL SELECT policy_id, 'zero_length' FROM schedules WHERE start_s = stop_s
  UNION ALL SELECT policy_id, 'unknown_policy' FROM schedules WHERE policy_id NOT IN (SELECT policy_id FROM policies)
)
"""

# The default window: ISO weekdays 6 and 7, 22:00 to 02:00 the next morning.
IN_CALENDAR_WINDOW = """
WITH e AS (
  SELECT log_id, logged_at, CAST(timezone('UTC', logged_at) AS DATE) AS d,
         CAST(floor(epoch(logged_at)) AS BIGINT) % 86400 AS s
  FROM app_logs
)
SELECT log_id, logged_at,
       CASE WHEN logged_at IS NULL THEN NULL
            ELSE (s >= 79200 AND isodow(d) IN (6, 7)) OR (s <= 7200 AND isodow(d - 1) IN (6, 7)) END AS inside
FROM e
"""

CALENDAR_TAG_STREAM = IN_CALENDAR_WINDOW

POLICY_WINDOWS_IN_RANGE = """
WITH g AS (SELECT CAST(unnest(generate_series(DATE '2025-06-01', DATE '2025-06-30', INTERVAL 1 DAY)) AS DATE) AS d)
SELECT s.policy_id, CAST(g.d AS TIMESTAMP) + to_seconds(s.start_s) AS window_start,
       CAST(g.d AS TIMESTAMP) + to_seconds(s.stop_s) + CASE WHEN s.start_s <= s.stop_s THEN INTERVAL 0 DAY
                                                           ELSE INTERVAL 1 DAY END AS window_stop
FROM schedules s CROSS JOIN g
WHERE s.enabled AND CASE WHEN s.kind = 'MONTH'
                         THEN list_contains(s.days, day(g.d)) OR (list_contains(s.days, -1) AND g.d = last_day(g.d))
                         ELSE list_contains(s.days, isodow(g.d)) END
"""

# Window test of one schedule row ``sc`` for an event at UTC day ``d`` and second ``s``.
_IN_WINDOW = """
  CASE WHEN sc.start_s <= sc.stop_s THEN e.s BETWEEN sc.start_s AND sc.stop_s AND (
         CASE WHEN sc.kind = 'MONTH' THEN list_contains(sc.days, day(e.d)) OR (list_contains(sc.days, -1) AND e.d = last_day(e.d))
              ELSE list_contains(sc.days, isodow(e.d)) END)
       ELSE (e.s >= sc.start_s AND (
         CASE WHEN sc.kind = 'MONTH' THEN list_contains(sc.days, day(e.d)) OR (list_contains(sc.days, -1) AND e.d = last_day(e.d))
              ELSE list_contains(sc.days, isodow(e.d)) END))
         OR (e.s <= sc.stop_s AND (
         CASE WHEN sc.kind = 'MONTH' THEN list_contains(sc.days, day(e.d - 1))
                                          OR (list_contains(sc.days, -1) AND e.d - 1 = last_day(e.d - 1))
              ELSE list_contains(sc.days, isodow(e.d - 1)) END)) END
"""

POLICIES_DUE_NOW = """
WITH e AS (SELECT DATE '2025-06-01' AS d, 3600 AS s)
SELECT p.policy_id, p.entity, p.keep_days
FROM schedules sc JOIN policies p USING (policy_id) CROSS JOIN e
WHERE sc.enabled AND """ + _IN_WINDOW

POLICY_WINDOW_EVENTS = """
WITH e AS (
  SELECT level, CAST(timezone('UTC', logged_at) AS DATE) AS d, CAST(floor(epoch(logged_at)) AS BIGINT) % 86400 AS s
  FROM app_logs WHERE logged_at IS NOT NULL
)
SELECT sc.policy_id, e.level, count(*) AS events
FROM schedules sc JOIN e ON sc.enabled AND """ + _IN_WINDOW + """
GROUP BY ALL
"""

# The throttle as a plain sequential walk per key (recursive), period 60 seconds.
_THROTTLE_WALK = """
WITH RECURSIVE e AS (
  SELECT log_id, source_key, logged_at, level, message, CAST(floor(epoch(logged_at)) AS BIGINT) AS sec,
         row_number() OVER (PARTITION BY source_key ORDER BY logged_at, log_id) AS rn
  FROM app_logs WHERE logged_at IS NOT NULL
),
walk AS (
  SELECT source_key, rn, sec AS last_kept, true AS kept FROM e WHERE rn = 1
  UNION ALL
  SELECT e.source_key, e.rn, CASE WHEN e.sec - w.last_kept > 60 THEN e.sec ELSE w.last_kept END,
         e.sec - w.last_kept > 60
  FROM walk w JOIN e ON e.source_key = w.source_key AND e.rn = w.rn + 1
),
flagged AS (
  SELECT e.*, w.kept, sum(CASE WHEN w.kept THEN 1 ELSE 0 END) OVER (PARTITION BY e.source_key ORDER BY e.rn) AS seg
  FROM e JOIN walk w USING (source_key, rn)
)
"""

THROTTLE_BY_KEY = _THROTTLE_WALK + """
SELECT log_id, source_key, logged_at FROM flagged WHERE kept
"""

THROTTLED_LOG_DIGEST = _THROTTLE_WALK + """
SELECT k.log_id, k.source_key, k.logged_at, k.level, k.message, c.n - 1 AS suppressed
FROM flagged k JOIN (SELECT source_key, seg, count(*) AS n FROM flagged GROUP BY ALL) c USING (source_key, seg)
WHERE k.kept
"""

# The stream throttle judges events in arrival order (received_at, then id); late events whose
# second is not after the key's last kept second are dropped.
THROTTLE_LOGS_STREAM = """
WITH RECURSIVE e AS (
  SELECT log_id, source_key, logged_at, CAST(floor(epoch(logged_at)) AS BIGINT) AS sec,
         row_number() OVER (PARTITION BY source_key ORDER BY received_at, log_id) AS rn
  FROM app_logs WHERE logged_at IS NOT NULL
),
walk AS (
  SELECT source_key, rn, sec AS last_kept, true AS kept FROM e WHERE rn = 1
  UNION ALL
  SELECT e.source_key, e.rn, CASE WHEN e.sec - w.last_kept > 60 THEN e.sec ELSE w.last_kept END,
         e.sec - w.last_kept > 60
  FROM walk w JOIN e ON e.source_key = w.source_key AND e.rn = w.rn + 1
)
SELECT e.log_id, e.source_key, e.logged_at FROM e JOIN walk w USING (source_key, rn) WHERE w.kept
"""

# Freshly archived call-record slices restored from the new archive: the merged manifest count
# must equal the rows this run stored, else the slice is refused.
RESTORE_FROM_ARCHIVE = UPSERT_MANIFEST.replace(
    "\nSELECT\n  CASE WHEN o_schema IS NOT NULL THEN o_policy_id",
    ",\nmerged AS (\nSELECT\n  CASE WHEN o_schema IS NOT NULL THEN o_policy_id", 1) + """),
cand AS (
  SELECT m.* FROM merged m JOIN policies p USING (policy_id)
  WHERE m.deleted_at IS NULL AND m.content_date <= DATE '2025-07-01'
)
SELECT c.policy_id, c.schema_name, c.table_name, c.content_date, a.rows AS content_rows, a.rows AS stored_rows,
       'restored' AS status
FROM cand c JOIN arch a
  ON a.date_col = 'st_date' AND a.schema_name = c.schema_name AND a.table_name = c.table_name
 AND a.content_date = c.content_date
"""
