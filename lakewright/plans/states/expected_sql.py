"""DuckDB reference queries that define the expected results of the state log jobs."""

_SPELLS_CTE = """
spells AS (
    SELECT *, row_number() OVER (w ORDER BY from_ts, record_id) AS step, count(*) OVER w AS spell_length
    FROM (SELECT DISTINCT ON (record_id) * EXCLUDE (log_entries, repeated_fault_codes) FROM node_states)
    WHERE node_id IS NOT NULL AND spell_number IS NOT NULL WINDOW w AS (PARTITION BY node_id, spell_number))
"""

SKEWED_RUNNING_TOTAL_SQL = """
SELECT record_id, node_id, from_ts,
       (sum(duration_minutes) OVER (PARTITION BY node_id ORDER BY from_ts))::BIGINT AS running_minutes
FROM node_states
"""

RARE_FAULT_LISTS_SQL = """
SELECT record_id,
       if(codes IS NULL OR 10000 * count(*) OVER (PARTITION BY codes) >= count(codes) OVER (), codes, 'Other')
           AS fault_list
FROM (SELECT DISTINCT record_id, list_aggregate(repeated_fault_codes, 'string_agg', ',') AS codes FROM node_states)
"""

SPELL_STEP_FEATURES_SQL = f"""
WITH {_SPELLS_CTE}
SELECT record_id, step, spell_length, last_value(fault_code IGNORE NULLS) OVER so_far AS last_fault_code,
       (step > 1 AND repeat_offender IS DISTINCT FROM lag(repeat_offender) OVER so_far)::INT AS offender_changed
FROM spells WINDOW so_far AS (PARTITION BY node_id, spell_number ORDER BY step)
"""

REPEAT_OFFENDER_PREFIXES_SQL = f"""
WITH {_SPELLS_CTE},
turns AS (
    SELECT node_id, spell_number, min(step) FILTER (repeat_offender = 2) AS turn, unnest([1, 2]) AS stage
    FROM spells WHERE spell_length <= 23 GROUP BY node_id, spell_number HAVING bool_or(repeat_offender = 1))
SELECT node_id, spell_number, stage, count(*)::INT AS sequence_length, list(record_id ORDER BY step) AS record_ids,
       last(fault_code ORDER BY step) AS fault_code
FROM spells JOIN turns USING (node_id, spell_number) WHERE step <= turn + stage - 2 GROUP BY ALL
"""

CONTRASTIVE_EXAMPLES_SQL = f"""
WITH {_SPELLS_CTE},
negatives AS (
    SELECT pair_id, sequence_length, unnest(named) AS negative, generate_subscripts(named, 1) + 1 AS member_number
    FROM (SELECT *, json_extract(try_cast(negative_examples AS JSON), '$[*]') AS named FROM contrastive_pairs)),
members AS (
    SELECT pair_id, 0 AS member_number, 'query' AS kind, node_id, spell_number, sequence_length FROM contrastive_pairs
    UNION ALL SELECT pair_id, 1, 'positive', node_id, spell_number, sequence_length FROM contrastive_pairs
    UNION ALL
    SELECT pair_id, member_number, 'negative', negative ->> 'NodeId', (negative ->> 'SpellNumber')::INT, sequence_length
    FROM negatives)
SELECT pair_id, member_number::INT AS member_number, kind, m.node_id, m.spell_number,
       coalesce(list(record_id ORDER BY step) FILTER (step IS NOT NULL), []) AS record_ids,
       coalesce(list(to_state ORDER BY step) FILTER (step IS NOT NULL), []) AS to_states
FROM members m
LEFT JOIN spells s ON s.node_id = m.node_id AND s.spell_number = m.spell_number
                  AND step <= least(sequence_length::BIGINT + 1, spell_length) - (kind = 'query')::INT
GROUP BY ALL
"""

CURRICULUM_DRAW_COUNTS_SQL = """
WITH levels AS (
    SELECT curriculum, count(*) AS pairs, sum(count(*)) OVER () AS total, unnest(generate_series(1, 10))::INT AS epoch
    FROM contrastive_pairs WHERE test_split = 'train' GROUP BY curriculum)
SELECT epoch, curriculum,
       least(total * CASE curriculum WHEN 'low' THEN 70 - 7 * epoch WHEN 'medium' THEN greatest(20 - 2 * epoch, 10)
                                     WHEN 'high' THEN epoch ELSE 0 END // 100, pairs)::BIGINT AS draws
FROM levels WHERE draws > 0
"""
