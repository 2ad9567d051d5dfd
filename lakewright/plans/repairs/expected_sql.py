"""DuckDB SQL queries that compute the expected results of the repair jobs."""

_DATED_CTE = r"""
zoned AS (
    SELECT * EXCLUDE (created_date, work_end_date),
           try_cast(regexp_replace(COLUMNS('^(created|work_end)_date$'), '^(.{10}[T ][\d:.]+)$', '\1Z') AS TIMESTAMPTZ)
               AT TIME ZONE 'UTC' AS '\1_at'
    FROM repair_tickets),
dated AS (SELECT * FROM zoned WHERE created_at IS NOT NULL)
"""

_HAS_VECTOR = """
coalesce(len(action_embedding) = 24 AND len(list_filter(action_embedding, lambda x: isfinite(x))) = 24, false)
"""

_SERVERS_CTE = """
servers AS (
    SELECT *, coalesce(sku_alias, nullif(regexp_extract(component_name, 'SKU-[0-9]{6}'), '')) AS sku_id
    FROM components WHERE item_class = 'Server' AND is_current = 1)
"""

_PATHS_CTE = f"""RECURSIVE {_SERVERS_CTE},
walks AS (
    SELECT s.component_id AS root_id, s.sku_id, e.*, 1 AS bom_level, [e.source_id] AS above
    FROM servers s JOIN bom_edges e ON e.source_id = s.component_id
    UNION ALL
    SELECT w.root_id, w.sku_id, e.*, w.bom_level + 1, list_append(w.above, e.source_id)
    FROM walks w JOIN bom_edges e ON e.source_id = w.related_id WHERE NOT list_contains(w.above, w.related_id)),
paths AS (SELECT * FROM walks WHERE NOT list_contains(above, related_id))
"""

SERVER_SKU_CATALOG_SQL = f"""
WITH {_SERVERS_CTE}
SELECT component_id, sku_id, nullif(COLUMNS('business_group|target_workload|air_flow|weight_kg'), '<missing>')
FROM servers WHERE sku_id IN (SELECT sku_id FROM repair_tickets)
"""

BOM_EXPLOSION_SQL = f"""
WITH {_PATHS_CTE}
SELECT root_id, edge_id, source_id AS parent_id, related_id AS child_id, bom_level, quantity, substitutes, sort_order
FROM paths
"""

BOM_CYCLE_EDGES_SQL = f"""
WITH {_PATHS_CTE}
SELECT edge_id, source_id, related_id, count(*) AS paths_cut FROM walks WHERE list_contains(above, related_id)
GROUP BY ALL
"""

BOM_SKU_ROLLUP_SQL = f"""
WITH {_PATHS_CTE}
SELECT sku_id, count(*) AS bom_rows, coalesce(sum(quantity), 0)::BIGINT AS bom_quantity,
       coalesce(sum(substitutes), 0)::BIGINT AS bom_substitutes, max(bom_level) AS max_depth,
       max((SELECT max(e.quantity) FROM bom_edges e WHERE e.related_id = root_id)) AS blades
FROM paths WHERE sku_id IS NOT NULL GROUP BY sku_id
"""

REPAIR_CHAIN_MERGE_SQL = f"""
WITH {_DATED_CTE},
repairs AS (
    SELECT * FROM dated
    WHERE contains(repair_actions, 'Replace') AND json_type(try_cast(repair_actions AS JSON)) = 'ARRAY'
    QUALIFY row_number() OVER (
        PARTITION BY node_id, fault_code, minutes_in_production, repair_actions ORDER BY created_at, ticket_id) = 1),
gaps AS (
    SELECT *, coalesce(created_at > lag(created_at) OVER w + INTERVAL 24 HOUR, true)::INT AS starts
    FROM repairs WINDOW w AS (PARTITION BY node_id ORDER BY created_at, ticket_id)),
numbered AS (
    SELECT *, (sum(starts) OVER (PARTITION BY node_id ORDER BY created_at, ticket_id))::BIGINT AS chain_number
    FROM gaps),
chains AS (
    SELECT last(ticket_id ORDER BY created_at, ticket_id) AS ticket_id, count(*) AS chain_size,
           '[' || string_agg((json(repair_actions)::VARCHAR)[2:-2], ',' ORDER BY created_at, ticket_id) || ']'
               AS actions
    FROM numbered GROUP BY node_id, chain_number)
SELECT ticket_id, node_id, chain_number, chain_size, created_at, actions, coalesce(minutes_in_production, 0) AS minutes,
       regexp_matches(actions, 'Motherboard|CPU|GPU|FPGA')::INT AS severe,
       (root_caused IS NOT DISTINCT FROM 'true')::INT AS root_caused,
       (epoch_us(created_at) - epoch_us(first_seen)) / 3.6e9 AS device_age_hours
FROM chains JOIN numbered USING (ticket_id) WHERE censored IS NOT NULL
"""

SEQUENCE_AUGMENTATION_SQL = f"""
WITH {_DATED_CTE},
placed AS (
    SELECT node_id, ticket_id, row_number() OVER (w ORDER BY created_at, ticket_id) AS place, count(*) OVER w AS n,
           sum(coalesce(minutes_in_production, 0)) OVER w AS total
    FROM dated WINDOW w AS (PARTITION BY node_id)),
elements AS (
    SELECT 0 AS slice_number, place AS step, node_id, '_full' AS sequence_type, ticket_id FROM placed
    UNION ALL SELECT 0, n - place + 1, node_id, '_inverted', ticket_id FROM placed WHERE n >= 2 AND total <> 0
    UNION ALL SELECT place, 1, node_id, '_window_slice', ticket_id FROM placed WHERE n > 2 AND place < n
    UNION ALL SELECT place - 1, 2, node_id, '_window_slice', ticket_id FROM placed WHERE n > 2 AND place > 1)
SELECT node_id || sequence_type AS sequence_id, * FROM elements
"""

REPAIR_SEQUENCES_SQL = f"""
WITH {_DATED_CTE},
steps AS (
    SELECT *, [coalesce(ticket_agility, 0)::FLOAT] || if({_HAS_VECTOR}, action_embedding, repeat([0::FLOAT], 24))
           AS vector
    FROM dated)
SELECT node_id, count(*)::INT AS sequence_length, list(ticket_id ORDER BY created_at, ticket_id) AS ticket_ids,
       list(coalesce(fault_code, 0) ORDER BY created_at, ticket_id) AS fault_codes,
       list(vector ORDER BY created_at, ticket_id) AS features,
       list(ln(1 + greatest(minutes_in_production, 0)) ORDER BY created_at, ticket_id) AS labels
FROM steps GROUP BY node_id
"""

SKU_FAULT_ENTROPY_SQL = """
SELECT sku_id, sum(n)::BIGINT AS tickets, count(*) AS fault_codes, sum(p * ln(1 / p)) AS entropy
FROM (SELECT sku_id, count(*) AS n, n / sum(n) OVER (PARTITION BY sku_id) AS p
      FROM repair_tickets WHERE sku_id IS NOT NULL AND fault_code IS NOT NULL GROUP BY sku_id, fault_code)
GROUP BY sku_id
"""

FAULT_FIRST_HOPS_SQL = f"""
WITH {_DATED_CTE}
SELECT fault_code, top_fault_hops, ticket_id FROM dated WHERE fault_code IS NOT NULL AND top_fault_hops <> ''
QUALIFY row_number() OVER (PARTITION BY fault_code ORDER BY node_id, created_at, ticket_id) = 1
"""

DEVICE_HISTORY_FEATURES_SQL = f"""
WITH {_DATED_CTE}
SELECT ticket_id, node_id, row_number() OVER w AS repair_number,
       row_number() OVER (PARTITION BY node_id, fault_code ORDER BY created_at, ticket_id) AS fault_number,
       lag(work_end_at) OVER w AS previous_end,
       coalesce((epoch_us(created_at) - epoch_us(lag(work_end_at) OVER w)) / 3.6e9, 0) AS hours_since_repair,
       coalesce(age, max(age) OVER ()) AS device_age_hours
FROM (SELECT *, (epoch_us(created_at) - epoch_us(first_seen)) / 3.6e9 AS age FROM dated)
WINDOW w AS (PARTITION BY node_id ORDER BY created_at, ticket_id)
"""

TECHNICIAN_RUNNING_AGILITY_SQL = f"""
WITH {_DATED_CTE}
SELECT ticket_id, technician, count(nullif(ticket_agility, 'NaN')) OVER w AS earlier_values,
       avg(nullif(ticket_agility, 'NaN')) OVER w AS mean_before
FROM dated WHERE technician IS NOT NULL
WINDOW w AS (PARTITION BY technician ORDER BY created_at, ticket_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""

USUAL_REPAIR_BEFORE_SQL = f"""
WITH {_DATED_CTE},
placed AS (
    SELECT ticket_id, sku_id, fault_code, repair_actions, row_number() OVER (ORDER BY created_at, ticket_id) AS place
    FROM dated WHERE sku_id IS NOT NULL AND fault_code IS NOT NULL)
SELECT t.ticket_id, e.repair_actions AS usual_actions, count(e.place) AS times_used
FROM placed t
LEFT JOIN placed e
  ON e.sku_id = t.sku_id AND e.fault_code = t.fault_code AND e.place < t.place AND e.repair_actions IS NOT NULL
GROUP BY t.ticket_id, e.repair_actions
QUALIFY row_number() OVER (PARTITION BY t.ticket_id ORDER BY count(e.place) DESC, max(e.place) DESC) = 1
"""

TECHNICIAN_PROFILE_SQL = """
SELECT technician, avg(nullif(ticket_agility, 'NaN')) AS mean_agility, avg(minutes_in_production) AS mean_minutes,
       count(fault_code) AS experience, count(DISTINCT repair_actions) AS action_diversity,
       coalesce(avg(ln(1 / p)), 0) AS specialisation
FROM (SELECT *, nullif(count(fault_code) OVER (PARTITION BY technician, fault_code), 0)
                    / count(fault_code) OVER (PARTITION BY technician) AS p
      FROM repair_tickets WHERE technician IS NOT NULL)
GROUP BY technician
"""

TECHNICIAN_NODE_FAMILIARITY_SQL = f"""
WITH {_DATED_CTE},
fitted AS (
    SELECT technician, node_id, count(*) AS n FROM dated
    WHERE technician IS NOT NULL AND created_at < TIMESTAMP '2023-07-01' GROUP BY ALL)
SELECT ticket_id, n IS NOT NULL AS seen, coalesce(n, (SELECT median(n) FROM fitted))::DOUBLE AS repairs_on_node
FROM repair_tickets LEFT JOIN fitted USING (technician, node_id)
"""

ACTION_VECTOR_IMPUTE_SQL = f"""
WITH checked AS (SELECT *, {_HAS_VECTOR} AS has_vector FROM repair_tickets),
texts AS (
    SELECT arg_min(action_embedding, ticket_id) AS vector FROM checked
    WHERE has_vector AND repair_actions IS NOT NULL GROUP BY repair_actions),
means AS (
    SELECT axis, avg(x::DOUBLE)::FLOAT AS x
    FROM (SELECT unnest(vector) AS x, generate_subscripts(vector, 1) AS axis FROM texts) GROUP BY axis)
SELECT ticket_id, NOT has_vector AS imputed,
       if(has_vector, action_embedding, (SELECT list(x ORDER BY axis) FROM means))[1:8] AS action_vector
FROM checked
"""

RANK_AGREEMENT_SQL = """
WITH points AS (
    SELECT sku_id, ticket_id, ticket_agility AS x, minutes_in_production AS y FROM repair_tickets
    WHERE sku_id IS NOT NULL AND NOT isnan(x) AND y IS NOT NULL)
SELECT a.sku_id, count(*) FILTER (a.ticket_id = b.ticket_id) AS tickets,
       count(*) FILTER (a.x < b.x AND a.y < b.y) AS concordant, count(*) FILTER (a.x < b.x AND a.y > b.y) AS discordant,
       (concordant - discordant) / nullif(sqrt(count(*) FILTER (a.x < b.x)) * sqrt(count(*) FILTER (a.y < b.y)), 0)
           AS tau_b
FROM points a JOIN points b USING (sku_id) GROUP BY a.sku_id
"""

MACHINES_NEVER_REPAIRED_SQL = """
SELECT node_id, sku_id, lifecycle, snapshot_ts AS last_seen FROM node_snapshots ANTI JOIN repair_tickets USING (node_id)
QUALIFY row_number() OVER (PARTITION BY node_id ORDER BY snapshot_ts DESC, snapshot_id DESC) = 1
"""
