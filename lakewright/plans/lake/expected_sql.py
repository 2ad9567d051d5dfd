"""DuckDB SQL queries that produce the expected results for the raw-file jobs."""

RECENT_FILES_SQL = """
SELECT file_path, last_modified, octet_length(file_bytes) AS size_bytes
FROM lake_files
WHERE file_bytes IS NOT NULL
  AND last_modified > (SELECT max(last_modified) FROM lake_files) - INTERVAL 24 HOUR
  AND (contains(file_path, '.parquet') OR contains(file_path, '.json') OR contains(file_path, '.csv.gz'))
"""

NODE_HISTORY_EXTRACT_SQL = """
SELECT record_id, node_id, from_ts, from_state, to_state, fault_code, year(from_ts)::INT AS year_number
FROM node_states
WHERE node_id = (
    SELECT node_id FROM node_states WHERE node_id IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, node_id LIMIT 1)
"""

_JSON_FILES_CTE = """
json_files AS (
    SELECT file_path, last_modified, try_cast(try(decode(file_bytes)) AS JSON) AS doc
    FROM lake_files WHERE ends_with(file_path, '.json'))
"""

_PAGES_CTE = f"""{_JSON_FILES_CTE},
item_pages AS (
    SELECT * FROM json_files WHERE starts_with(file_path, 'raw/workitems/') AND json_type(doc, '$.value') = 'ARRAY')
"""

WORKITEM_REVISIONS_FLATTEN_SQL = f"""
WITH {_PAGES_CTE},
entries AS (SELECT file_path, last_modified, unnest(json_extract(doc, '$.value[*]')) AS e FROM item_pages),
kept AS (
    SELECT (e ->> 'id')::BIGINT AS item_id, (e ->> 'rev')::INT AS rev,
           e ->> '$.fields."System.Title"' AS title,
           e ->> '$.fields."System.State"' AS item_state,
           try_cast(e ->> '$.fields."System.ChangedDate"' AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS changed_at,
           e ->> '$.fields."System.AssignedTo".displayName' AS assigned_to,
           e ->> '$.fields."System.Description"' AS description
    FROM entries WHERE item_id IS NOT NULL AND rev IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY item_id, rev ORDER BY last_modified DESC, file_path DESC) = 1)
SELECT item_id, rev, changed_at,
       CASE WHEN bool_or(contains(COLUMNS('title|item_state|assigned_to|description'), '<span')) OVER ()
            THEN regexp_replace(COLUMNS('title|item_state|assigned_to|description'), '<[^<]+?>', ' ', 'g')
            ELSE COLUMNS('title|item_state|assigned_to|description') END
FROM kept
"""

WORKITEM_NEXT_PAGES_SQL = rf"""
WITH {_PAGES_CTE},
named AS (
    SELECT *, split_part(parse_filename(file_path), '_', 1)::BIGINT AS item_id,
           split_part(parse_filename(file_path), '_', 2)::BIGINT AS page_start
    FROM item_pages WHERE regexp_matches(file_path, '/\d+_\d+_\d+\.json$'))
SELECT item_id, (page_start + 200)::INT AS next_skip,
       count(DISTINCT page_start) OVER (PARTITION BY item_id) AS pages_held
FROM named
QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY page_start DESC, last_modified DESC, file_path DESC) = 1
    AND json_array_length(doc, '$.value') = 200
"""

_POINTS_CTE = f"""{_JSON_FILES_CTE},
metrics AS (
    SELECT file_path, doc ->> 'resource' AS resource_name, unnest(json_extract(doc, '$.metrics[*]')) AS metric
    FROM json_files WHERE starts_with(file_path, 'raw/metrics/')),
data_points AS (
    SELECT file_path, metric ->> 'name' AS metric_name, resource_name,
           try_cast(point ->> 'timestamp' AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS measured_at,
           (point ->> 'total')::DOUBLE AS total
    FROM (SELECT *, unnest(json_extract(metric, '$.timeseries[*].data[*]')) AS point FROM metrics))
"""

METRIC_TOTALS_SQL = f"""
WITH {_POINTS_CTE}
SELECT m.*, count(p.file_path) AS points, coalesce(sum(p.total), 0) AS total, max(p.measured_at) AS newest_at
FROM (SELECT DISTINCT file_path, metric ->> 'name' AS metric_name, resource_name FROM metrics) m
LEFT JOIN data_points p ON p.file_path = m.file_path AND p.metric_name IS NOT DISTINCT FROM m.metric_name
GROUP BY ALL
"""

METRIC_POINTS_SQL = f"""
WITH {_POINTS_CTE}
SELECT *, (row_number() OVER (PARTITION BY file_path, metric_name ORDER BY measured_at DESC, total DESC))::INT
       AS recency
FROM data_points
"""

HIGH_WATER_MARKS_SQL = """
SELECT 'node_states' AS table_name, 'record_id' AS column_name, max(record_id)::VARCHAR AS high_water_mark
FROM node_states
UNION ALL SELECT 'node_states', 'from_ts', max(from_ts)::VARCHAR FROM node_states
UNION ALL SELECT 'node_snapshots', 'snapshot_id', max(snapshot_id)::VARCHAR FROM node_snapshots
UNION ALL SELECT 'node_snapshots', 'load_date', max(load_date)::VARCHAR FROM node_snapshots
UNION ALL SELECT 'repair_tickets', 'ticket_id', max(ticket_id)::VARCHAR FROM repair_tickets
UNION ALL SELECT 'license_usage', 'usage_date', max(usage_date)::VARCHAR FROM license_usage
"""

USAGE_CSV_HANDOVER_SQL = """
SELECT feature_name, usage_date, max(feature_peak) AS peak, count(DISTINCT user_id) AS users
FROM license_usage GROUP BY ALL
"""
