"""DuckDB SQL queries for the expected final results of the streaming jobs."""

STREAM_SCD2_MERGE_SQL = """
WITH starts AS (
    SELECT *, strftime(snapshot_ts, '%Y%m%d')::INT AS effective_date
    FROM (SELECT DISTINCT *, (sku_id, lifecycle, bios_version, memory_gb) AS attributes FROM node_snapshots)
    QUALIFY attributes IS DISTINCT FROM lag(attributes) OVER (
        PARTITION BY node_id, node_name, tenant ORDER BY snapshot_ts, snapshot_id))
SELECT snapshot_id, node_id, node_name, tenant, sku_id, lifecycle, bios_version, memory_gb, effective_date,
       lead(effective_date, 1, 20991231) OVER w AS expiration_date,
       (lead(effective_date) OVER w IS NULL)::TINYINT AS current_version
FROM starts WINDOW w AS (PARTITION BY node_id, node_name, tenant ORDER BY snapshot_ts, snapshot_id)
"""

STREAM_REPAIR_CHAINS_SQL = r"""
WITH dated AS (
    SELECT *, try_cast(regexp_replace(created_date, '^(.{10}[T ][\d:.]+)$', '\1Z') AS TIMESTAMPTZ) AT TIME ZONE 'UTC'
                  AS created_at
    FROM repair_tickets WHERE created_at IS NOT NULL),
gaps AS (
    SELECT *, coalesce(created_at > lag(created_at) OVER w + INTERVAL 24 HOUR, true)::INT AS starts
    FROM dated WINDOW w AS (PARTITION BY node_id ORDER BY created_at, ticket_id))
SELECT node_id, min(created_at) AS chain_start, max(created_at) AS chain_end, count(*) AS tickets,
       sum(coalesce(minutes_in_production, 0))::BIGINT AS total_minutes
FROM (SELECT *, sum(starts) OVER (PARTITION BY node_id ORDER BY created_at, ticket_id) AS chain FROM gaps)
GROUP BY node_id, chain
"""

STREAM_DEDUPE_SQL = "SELECT DISTINCT record_id, node_id, from_ts, from_state, to_state, fault_code FROM node_states"

STREAM_USAGE_PEAKS_SQL = """
SELECT feature_name, window_days, usage_date - back::INT AS window_start, max(feature_peak) AS peak,
       count(*) AS row_count
FROM license_usage, (VALUES (1), (7)) sizes(window_days), range(7) offsets(back)
WHERE feature_peak IS NOT NULL AND back < window_days GROUP BY ALL
"""

STREAM_RUNNING_FEATURES_SQL = """
SELECT node_id, count(*) AS row_count, avg(duration_minutes) AS mean_minutes, max(from_ts) AS last_from_ts,
       last(from_state ORDER BY from_ts, record_id) AS last_state
FROM node_states WHERE node_id IS NOT NULL GROUP BY node_id
"""
