"""DuckDB SQL queries for the expected results of the usage jobs."""

_DAILY_CTE = """
peaks AS (
    SELECT feature_name, usage_date AS ds, max(feature_peak) AS y FROM license_usage
    WHERE feature_peak IS NOT NULL GROUP BY ALL),
spine AS (
    SELECT feature_name,
           unnest(generate_series(min(ds), (SELECT max(usage_date) FROM license_usage), INTERVAL 1 DAY))::DATE AS ds
    FROM peaks GROUP BY feature_name),
daily AS (
    SELECT feature_name, ds, coalesce(y, 0) AS y, y IS NOT NULL AS has_peak, count(*) OVER w AS n,
           max(ds) OVER w AS last_ds
    FROM spine LEFT JOIN peaks USING (feature_name, ds) WINDOW w AS (PARTITION BY feature_name))
"""

_MONTHLY_CTE = f"""{_DAILY_CTE},
monthly AS (
    SELECT *, count(*) OVER w AS n, row_number() OVER (w ORDER BY month_end DESC) AS back
    FROM (SELECT feature_name, last_day(ds) AS month_end, coalesce(max(y) FILTER (has_peak), 0) AS y FROM daily
        GROUP BY ALL)
    WINDOW w AS (PARTITION BY feature_name))
"""

DAILY_USAGE_SERIES_SQL = """
WITH peaks AS (
    SELECT 'All' AS dataset, feature_name, usage_date AS ds, max(feature_peak) AS y FROM license_usage GROUP BY ALL
    UNION ALL
    SELECT project, feature_name, usage_date, max(project_peak) FROM license_usage
    WHERE project <> 'All' AND NOT regexp_matches(feature_name, '[0-9]') GROUP BY ALL),
spine AS (
    SELECT dataset, feature_name,
           unnest(generate_series(min(ds), (SELECT max(usage_date) FROM license_usage), INTERVAL 1 DAY))::DATE AS ds
    FROM peaks WHERE y IS NOT NULL GROUP BY dataset, feature_name)
SELECT dataset, feature_name, ds, coalesce(y, 0) AS y FROM spine LEFT JOIN peaks USING (dataset, feature_name, ds)
QUALIFY count(*) OVER (PARTITION BY dataset, feature_name) >= 90
"""

WEEKLY_USAGE_SERIES_SQL = f"""
WITH {_DAILY_CTE},
users AS (SELECT feature_name, usage_date AS ds, count(DISTINCT user_id) AS users FROM license_usage GROUP BY ALL)
SELECT feature_name, ds + (7 - isodow(ds))::INT AS week_end, coalesce(max(y) FILTER (has_peak), 0) AS y,
       coalesce(max(users.users), 0) AS peak_users
FROM daily LEFT JOIN users USING (feature_name, ds) GROUP BY feature_name, week_end
QUALIFY count(*) OVER (PARTITION BY feature_name) >= 13
"""

MONTHLY_SCALED_SERIES_SQL = f"""
WITH {_MONTHLY_CTE}
SELECT feature_name, month_end, y, back <= 6 AS is_holdout,
       greatest(max(abs(y)) FILTER (back > 6) OVER (PARTITION BY feature_name), 1) AS scale_factor,
       y / scale_factor AS scaled
FROM monthly WHERE n >= 12
"""

SERIES_SPARSITY_REPORT_SQL = f"""
WITH {_DAILY_CTE}
SELECT feature_name, min(ds) AS first_date, max(ds) FILTER (has_peak) AS last_date, count(*)::INT AS series_days,
       100 * count(*) FILTER (y = 0) / count(*) AS zero_percent,
       series_days >= 365 AND zero_percent < 70 AS forecastable
FROM daily GROUP BY feature_name
"""

BOXCOX_SERIES_SQL = f"""
WITH {_MONTHLY_CTE},
kept AS (SELECT * FROM monthly WHERE n >= 12 QUALIFY min(y) OVER (PARTITION BY feature_name) >= 0),
pairs AS (
    SELECT feature_name, avg(y + 1) AS m, stddev_samp(y + 1) AS s, unnest(generate_series(-20, 40)) / 20 AS tried
    FROM kept WHERE back > 6 GROUP BY feature_name, (back - 7) // 2 HAVING count(*) = 2),
criteria AS (
    SELECT feature_name, tried, stddev_samp(s / pow(m, 1 - tried)) / nullif(avg(s / pow(m, 1 - tried)), 0) AS criterion
    FROM pairs GROUP BY feature_name, tried
    QUALIFY criterion <= min(criterion) OVER (PARTITION BY feature_name) + 1e-9),
powers AS (SELECT feature_name, min(tried) AS best FROM criteria GROUP BY ALL)
SELECT feature_name, month_end, coalesce(best, 1) AS boxcox_lambda,
       if(boxcox_lambda = 0, ln(y + 1), (pow(y + 1, boxcox_lambda) - 1) / boxcox_lambda) AS transformed
FROM kept LEFT JOIN powers USING (feature_name)
"""

SEASONAL_NAIVE_BACKTEST_SQL = f"""
WITH {_DAILY_CTE},
days AS (
    SELECT feature_name, last_ds, last_ds + unnest(generate_series(-89, 90))::INT AS ds
    FROM daily WHERE n >= 97 AND ds = last_ds)
SELECT d.feature_name, d.ds, known.y AS prediction, truth.y AS actual, abs(truth.y - known.y) AS absolute_error
FROM days d
JOIN daily known ON known.feature_name = d.feature_name AND isodow(known.ds) = isodow(d.ds)
                AND if(d.ds <= d.last_ds, d.last_ds - 90, d.last_ds) - known.ds BETWEEN 0 AND 6
LEFT JOIN daily truth ON truth.feature_name = d.feature_name AND truth.ds = d.ds
"""

FORECAST_ENSEMBLE_SQL = f"""
WITH {_MONTHLY_CTE},
bases AS (
    SELECT feature_name, month_end, back, y::HUGEINT + 1 AS truth,
           lag(y::HUGEINT + 1, if(back <= 6, 7, 13) - back) OVER w AS a, lag(y::HUGEINT + 1, 12) OVER w AS b
    FROM monthly WHERE n >= 24 WINDOW w AS (PARTITION BY feature_name ORDER BY month_end)),
weights AS (
    SELECT feature_name, nullif(sum(a * a) * sum(b * b) - sum(a * b) * sum(a * b), 0) AS determinant,
           coalesce((sum(a * truth) * sum(b * b) - sum(b * truth) * sum(a * b)) / determinant, 0.5) AS weight_a,
           coalesce((sum(b * truth) * sum(a * a) - sum(a * truth) * sum(a * b)) / determinant, 0.5) AS weight_b
    FROM bases WHERE back BETWEEN 7 AND 12 GROUP BY feature_name)
SELECT feature_name, month_end, weight_a, weight_b, weight_a * a + weight_b * b AS prediction, truth::INT AS actual
FROM bases JOIN weights USING (feature_name) WHERE back <= 6
"""

FORECAST_ERROR_METRICS_SQL = f"""
WITH {_MONTHLY_CTE},
errors AS (
    SELECT feature_name, y + 1 AS truth, lag(y + 1, 12) OVER w AS f, if(back <= 6, truth - f, NULL)::DOUBLE AS e,
           if(back > 6, abs(y - lag(y) OVER w), NULL) AS change
    FROM monthly WHERE n >= 18 WINDOW w AS (PARTITION BY feature_name ORDER BY month_end))
SELECT feature_name, avg(abs(e)) AS mae, sqrt(avg(e * e)) AS rmse,
       if(count(e) FILTER (truth = 0) = 0, avg(100 * abs(e) / nullif(abs(truth), 0)), NULL) AS mape,
       if(count(e) FILTER (truth = 0 AND f = 0) = 0, avg(200 * abs(e) / nullif(abs(truth) + abs(f), 0)), NULL) AS smape,
       avg(greatest(0.95 * e, -0.05 * e)) AS pinball, mae / nullif(avg(change), 0) AS mase
FROM errors GROUP BY feature_name
"""

FORECAST_ERROR_SUMMARY_SQL = f"""
SELECT metric, avg(score) AS mean_value, count(score) AS defined, count(*) - count(score) AS undefined,
       median(score) AS median_value
FROM ({FORECAST_ERROR_METRICS_SQL}) UNPIVOT INCLUDE NULLS (score FOR metric IN (mae, rmse, mape, smape, pinball, mase))
GROUP BY metric
"""
