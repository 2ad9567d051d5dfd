"""DuckDB reference queries that define the expected results of the test run jobs."""

_NUMERIC_SETTINGS = "input_(queue_depth|stall_pct|read_pct|ecc_on|skew_ps|burst_len|watchdog|base_addr|spec_rev|voltage|temp_c|duty)"

_CELLS_CTE = """
cells AS (
    SELECT * FROM (SELECT test_split, COLUMNS(* EXCLUDE test_split)::VARCHAR FROM test_runs)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE test_split)))
    JOIN (SELECT column_name, column_type = 'DOUBLE' AS is_double FROM (DESCRIBE test_runs)) USING (column_name))
"""

SCHEMA_DISCOVERY_SQL = rf"""
WITH {_CELLS_CTE},
readings AS (
    SELECT column_name, nullif(cell, '<missing>') AS present,
           if(is_double OR regexp_full_match(cell, '-?\d+(\.\d+)?'), try_cast(cell AS DOUBLE), NULL) AS x,
           if(regexp_full_match(cell, if(is_double, '-?\d+\.0', '-?\d+')), try_cast(cell AS BIGINT), NULL) AS whole
    FROM cells WHERE starts_with(column_name, 'input_'))
SELECT column_name,
       CASE WHEN count(present) = 0 OR count(x) < count(present) THEN 'string'
            WHEN count(whole) < count(present) THEN 'double'
            WHEN count(try_cast(whole AS TINYINT)) = count(whole) THEN 'tinyint'
            WHEN count(try_cast(whole AS SMALLINT)) = count(whole) THEN 'smallint'
            WHEN count(try_cast(whole AS INT)) = count(whole) THEN 'int' ELSE 'bigint' END AS chosen_type,
       if(chosen_type = 'string', NULL, min(nullif(x, 'NaN'))) AS min_value,
       if(chosen_type = 'string', NULL, max(nullif(x, 'NaN'))) AS max_value,
       count(present) AS present_rows, count(*) - count(present) AS missing_rows,
       if(chosen_type = 'string', '<missing>', '0') AS fill_value
FROM readings GROUP BY column_name
"""

COLUMN_ROLES_SQL = f"""
WITH {_CELLS_CTE}
SELECT column_name, count(DISTINCT if(is_double AND cell = '-0.0', '0.0', nullif(cell, '<missing>')))
       AS distinct_values,
       CASE WHEN distinct_values = 2 THEN 'binary' WHEN distinct_values = 101 THEN 'continuous'
            WHEN distinct_values > 2 AND distinct_values < 0.05 * count(*) THEN 'categorical' ELSE 'other' END
                AS column_role
FROM cells WHERE test_split = 'train' AND starts_with(column_name, 'input_') GROUP BY column_name
"""

NULL_REPORT_SQL = f"""
WITH {_CELLS_CTE}
SELECT column_name, test_split, count(*) FILTER (cell IS NULL OR is_double AND cell LIKE '%nan') AS null_rows,
       count(*) AS split_rows
FROM cells GROUP BY column_name, test_split QUALIFY max(null_rows) OVER (PARTITION BY column_name) > 0
"""

_CATEGORIES = {
    "combo": "test_name, test_suite, ci_name",
    "ci_job": "ci_job",
    "project": "project",
    "test_type": "test_type",
}
_COUNT_TARGET_EXPRS = ", ".join(f"""
    if(list_count([{columns}]) = len([{columns}]), count(y) OVER (PARTITION BY {columns}), 0) AS {name}_ce,
    if({name}_ce = 0, 0, (sum(y) OVER (PARTITION BY {columns}) + 10 * avg(y) OVER ()) / ({name}_ce + 10))::FLOAT
        AS {name}_te
    """ for name, columns in _CATEGORIES.items())

COUNT_TARGET_ENCODING_SQL = f"""
SELECT run_id, test_split, {_COUNT_TARGET_EXPRS}
FROM (SELECT *, if(test_split = 'train', failed, NULL) AS y FROM test_runs)
"""

_ONE_HOT_EXPRS = ", ".join(f"""
    list_transform(
        (SELECT coalesce(list({name} ORDER BY n DESC, {name})[:-2], [])
         FROM (SELECT {name}, count(*) AS n FROM test_runs WHERE test_split = 'train' AND {name} IS NOT NULL
             GROUP BY 1)),
        lambda known: (known IS NOT DISTINCT FROM {name})::TINYINT) AS {name}_hot
    """ for name in ("ci_repo", "job_type", "project", "ci_name"))

ONE_HOT_ENCODING_SQL = f"SELECT run_id, test_split, {_ONE_HOT_EXPRS} FROM test_runs"

_ORDINAL_EXPRS = ", ".join(f"""
    list_position(
        (SELECT list_sort(list(DISTINCT coalesce({name}, 'NAN_NULL'))) FROM test_runs WHERE test_split = 'train')
            .list_append(coalesce({name}, 'NAN_NULL')),
        coalesce({name}, 'NAN_NULL')) AS {name}_code
    """ for name in ("test_name", "ci_job", "input_speed_bin", "input_hazard"))

ORDINAL_ENCODING_SQL = f"SELECT run_id, {_ORDINAL_EXPRS} FROM test_runs"

LABEL_CLASSES_SQL = """
WITH labelled AS (SELECT run_id, syndrome, (test_split = 'train')::INT AS is_train FROM test_runs
    WHERE syndrome IS NOT NULL),
folded AS (
    SELECT *, if(100 * sum(is_train) OVER (PARTITION BY syndrome) >= greatest(sum(is_train) OVER (), 1), syndrome,
           'other')
                  AS label
    FROM labelled),
classes AS (
    SELECT label, row_number() OVER (ORDER BY count(*) DESC, label) - 1 AS place,
           sum(count(*)) OVER () / (count(*) OVER () * count(*)) AS class_weight
    FROM folded WHERE is_train = 1 GROUP BY label)
SELECT run_id, label, coalesce(place, (SELECT count(*) FROM classes))::INT AS label_index, class_weight
FROM folded LEFT JOIN classes USING (label)
"""

FEATURE_SCALING_PUBLISH_SQL = f"""
SELECT run_id, test_split, syndrome, test_name,
       ((COLUMNS('input_.*') - coalesce(avg(COLUMNS('input_.*') * in_train) OVER (), 0))
           * coalesce(1 / nullif(stddev_samp(COLUMNS('input_.*') * in_train) OVER (), 0), 0))::FLOAT
FROM (SELECT run_id, test_split, syndrome, test_name, if(test_split = 'train', 1, NULL) AS in_train,
             nullif(COLUMNS('{_NUMERIC_SETTINGS}')::DOUBLE, 'NaN')
      FROM test_runs)
"""

IMPUTE_STANDARDISE_SQL = r"""
WITH known AS (
    SELECT run_id, if(test_split = 'train', 1, NULL) AS in_train, input_watchdog::DOUBLE AS watchdog,
           nullif(COLUMNS('input_(voltage|temp_c|duty)'), 'NaN') AS '\1_z'
    FROM test_runs),
filled AS (
    SELECT run_id, in_train, coalesce(COLUMNS('_z$'), median(COLUMNS('_z$') * in_train) OVER ()),
           coalesce(watchdog, 10 * max(watchdog * in_train) OVER ()) AS watchdog_z
    FROM known)
SELECT run_id, (COLUMNS('_z$') - avg(COLUMNS('_z$') * in_train) OVER ())
                   * coalesce(1 / nullif(stddev_pop(COLUMNS('_z$') * in_train) OVER (), 0), 0)
FROM filled
"""
