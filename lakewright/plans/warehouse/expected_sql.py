"""DuckDB SQL for the expected results of the history and warehouse jobs."""

SCD2_HISTORY_SQL = """
SELECT ticket_id, rev, ticket_state,
       strftime(changed_at, '%Y%m%d')::INT AS effective_date,
       coalesce(strftime(lead(changed_at) OVER w - INTERVAL 1 DAY, '%Y%m%d')::INT, 20991231) AS expiration_date,
       (lead(changed_at) OVER w IS NULL)::TINYINT AS current_version
FROM (SELECT DISTINCT ticket_id, rev, changed_at, ticket_state FROM ticket_revisions)
WINDOW w AS (PARTITION BY ticket_id ORDER BY changed_at, rev)
"""

# Excludes the surrogate key and source file name, which cannot be reproduced in SQL.
GOLD_SNAPSHOTS_SQL = """
SELECT * EXCLUDE (created_date, updated_date),
       (lead(snapshot_ts) OVER w IS NULL)::TINYINT AS current_version,
       strftime(snapshot_ts, '%Y%m%d')::INT AS effective_date,
       coalesce(strftime(lead(snapshot_ts) OVER w - INTERVAL 1 DAY, '%Y%m%d')::INT, 20991231) AS expiration_date
FROM (SELECT DISTINCT * FROM node_snapshots)
WINDOW w AS (PARTITION BY node_id ORDER BY snapshot_ts, snapshot_id)
"""

_CHANGE_SETS_CTE = """
change_sets AS (
    SELECT *, (sku_id, lifecycle, bios_version, memory_gb) AS attributes FROM node_snapshots
    QUALIFY row_number() OVER (
        PARTITION BY load_date, node_id, node_name, tenant ORDER BY snapshot_ts DESC, snapshot_id DESC) = 1)
"""

# Excludes the surrogate key, which cannot be reproduced in SQL.
MERGED_VERSIONS_SQL = f"""
WITH {_CHANGE_SETS_CTE},
starts AS (
    SELECT *, strftime(load_date, '%Y%m%d')::INT AS effective_date FROM change_sets
    QUALIFY attributes IS DISTINCT
    FROM lag(attributes) OVER (PARTITION BY node_id, node_name, tenant ORDER BY load_date))
SELECT snapshot_id, node_id, node_name, tenant, sku_id, lifecycle, bios_version, memory_gb, effective_date,
       lead(effective_date, 1, 20991231) OVER w AS expiration_date,
       (lead(effective_date) OVER w IS NULL)::TINYINT AS current_version
FROM starts
WINDOW w AS (PARTITION BY node_id, node_name, tenant ORDER BY load_date)
"""

PENDING_CHANGES_SQL = f"""
WITH {_CHANGE_SETS_CTE},
compared AS (
    SELECT *, row_number() OVER w = 1 AS is_new,
           list_filter([
               if(sku_id IS DISTINCT FROM lag(sku_id) OVER w, 'sku_id', NULL),
               if(lifecycle IS DISTINCT FROM lag(lifecycle) OVER w, 'lifecycle', NULL),
               if(bios_version IS DISTINCT FROM lag(bios_version) OVER w, 'bios_version', NULL),
               if(memory_gb IS DISTINCT FROM lag(memory_gb) OVER w, 'memory_gb', NULL)
           ], lambda name: name IS NOT NULL) AS differing
    FROM change_sets WINDOW w AS (PARTITION BY node_id, node_name, tenant ORDER BY load_date))
SELECT snapshot_id, node_id, node_name, tenant,
       CASE WHEN is_new THEN 'insert' WHEN len(differing) > 0 THEN 'update' ELSE 'unchanged' END AS change_kind,
       if(is_new, [], differing) AS changed_columns
FROM compared WHERE load_date = (SELECT max(load_date) FROM node_snapshots)
"""

WAREHOUSE_PUBLISH_SQL = """
SELECT ticket_id, rev, changed_at, left(ticket_state, 400000) AS ticket_state,
       left(resolution_details, 400000) AS resolution_details, left(resolutions_json, 400000) AS resolutions_json,
       review_score
FROM ticket_revisions
"""

_TEXT_LENGTHS_SQL = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, column_name, column_type, longest, (SELECT count(*) FROM {table}) AS row_count
    FROM (DESCRIBE {table})
    JOIN (UNPIVOT (SELECT coalesce(max(length(COLUMNS(*)::VARCHAR)), 0) FROM {table})
          ON COLUMNS(*) INTO NAME column_name VALUE longest) USING (column_name)
    """ for table in ("ticket_revisions", "node_snapshots", "test_runs"))

WAREHOUSE_COLUMN_PROFILE_SQL = f"""
WITH sized AS (SELECT *, if(column_type = 'VARCHAR', longest + 5, NULL)::INT AS width FROM ({_TEXT_LENGTHS_SQL}))
SELECT table_name, column_name,
       CASE WHEN width >= 8000 THEN 'varchar(max)' WHEN width IS NOT NULL THEN 'varchar(' || width || ')'
            WHEN column_type = 'DOUBLE' THEN 'float' WHEN column_type = 'BOOLEAN' THEN 'bit'
            WHEN column_type = 'INTEGER' THEN 'int' WHEN column_type LIKE 'TIMESTAMP%' THEN 'datetime2(7)'
            ELSE lower(column_type) END AS warehouse_type,
       width, coalesce(width >= 400000, false) AS over_long, row_count,
       if(row_count >= 60000000 AND max(width) OVER (PARTITION BY table_name) < 8000, 'columnstore', 'heap')
           AS storage_class
FROM sized
"""

WAREHOUSE_DATE_VIEW_SQL = """
WITH days AS (
    SELECT strftime(d, '%Y%m%d')::INT AS date_key, strftime(d, '%Y-%m-%d') AS day_text
    FROM generate_series(DATE '2013-01-01', DATE '2099-12-31', INTERVAL 1 DAY) calendar(d))
SELECT coalesce(i.day_text, '<missing>') AS install_date, coalesce(r.day_text, '<missing>') AS retire_date,
       snapshot_id, node_id, lifecycle
FROM node_snapshots
LEFT JOIN days i ON i.date_key = install_date_key
LEFT JOIN days r ON r.date_key = retire_date_key
"""

DATE_DIMENSION_SQL = """
WITH days AS (
    SELECT strftime(d, '%Y%m%d')::INT AS date_key, d::DATE AS d, strftime(d, '%Y%m%d') AS date_string, d AS labelled
    FROM generate_series(DATE '2013-01-01', DATE '2099-12-31', INTERVAL 1 DAY) AS series(d)
    UNION ALL VALUES (0, DATE '2099-12-31', '<not yet occurred>', DATE '2099-01-01'),
                     (-9999, DATE '2099-12-31', '<missing>', DATE '2099-01-01')
), holidays AS (
    SELECT d + CASE isodow(d) WHEN 6 THEN -1 WHEN 7 THEN 1 ELSE 0 END AS d FROM days
    WHERE strftime(d, '%m%d') IN ('0101', '0704', '1224', '1225')
    UNION SELECT d FROM days
    WHERE isodow(d) = 1 AND ((month(d), (day(d) + 6) // 7) IN ((1, 3), (2, 3), (9, 1)) OR month(d) = 5 AND day(d) > 24)
    UNION SELECT unnest([d, d + 1]) FROM days WHERE isodow(d) = 4 AND month(d) = 11 AND (day(d) + 6) // 7 = 4
), installs AS (
    SELECT coalesce(date_key, -9999) AS date_key, count(DISTINCT node_id) AS nodes
    FROM node_snapshots LEFT JOIN days ON date_key = install_date_key GROUP BY 1
)
SELECT date_key, d AS calendar_date, date_string, isoyear(d)::INT AS iso_year, week(d)::INT AS iso_week,
       isodow(d)::INT AS iso_weekday, year(d)::INT AS calendar_year, quarter(d)::INT AS calendar_quarter,
       month(d)::INT AS month_number, day(d)::INT AS day_of_month, dayofyear(d)::INT AS day_of_year,
       day(last_day(d))::INT AS days_in_month, dayname(d) AS day_name, monthname(labelled) AS month_name,
       strftime(labelled, '%b-%Y') AS month_year, strftime(date_trunc('week', d), '%Y%m%d')::INT AS monday_key,
       strftime(d, '%W')::INT AS american_week,
       (date_diff('day', date_trunc('week', date_trunc('year', d + 7 - iso_weekday)), d) // 7 + 1)::INT AS outlook_week,
       (isodow(d) > 5)::INT AS is_weekend, (d IN (FROM holidays))::INT AS is_holiday,
       (year(d) + (month(d) > 6)::INT)::INT AS fiscal_year, ((quarter(d) + 1) % 4 + 1)::INT AS fiscal_quarter,
       printf('Q%dFY%02d', fiscal_quarter, fiscal_year % 100) AS fiscal_label,
       printf('%dww%d.%d', iso_year % 100, iso_week, iso_weekday) AS work_week,
       printf('%dww%d.%d', calendar_year % 100, american_week, iso_weekday) AS american_work_week,
       date_diff('month', DATE '2013-01-01', labelled)::INT AS month_order,
       date_diff('quarter', DATE '2013-01-01', d)::INT AS fiscal_order, coalesce(nodes, 0) AS installed_nodes
FROM days LEFT JOIN installs USING (date_key)
"""
