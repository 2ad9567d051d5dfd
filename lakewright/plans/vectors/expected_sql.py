"""DuckDB SQL queries for the expected results of the vector jobs."""

_VECTORS_CTE = """
vectors AS (
    SELECT *, embedding::DOUBLE[] AS v FROM spell_vectors
    WHERE len(embedding) = 32 AND len(list_filter(embedding, lambda x: isfinite(x))) = 32)
"""

_LATEST_VECTORS_CTE = f"""{_VECTORS_CTE},
newest AS (SELECT node_id, spell_number, sequence_length, arg_max(v, vector_id) AS v FROM vectors GROUP BY ALL)
"""

_SCORED_CTE = """
scored AS (
    SELECT * FROM spell_vectors
    WHERE len(class_scores) > 0 AND len(list_filter(class_scores, lambda x: isfinite(x))) = len(class_scores))
"""

VECTOR_TOPK_EXACT_SQL = f"""
WITH {_VECTORS_CTE},
candidates AS MATERIALIZED (SELECT * FROM vectors WHERE list_max(v) <> 0 OR list_min(v) <> 0),
axes AS (
    SELECT fault_class, axis, avg(x) AS x
    FROM (SELECT fault_class, unnest(v) AS x, generate_subscripts(v, 1) AS axis FROM candidates)
    WHERE fault_class IS NOT NULL GROUP BY ALL),
means AS (SELECT fault_class AS query_class, list(x ORDER BY axis) AS q FROM axes GROUP BY ALL HAVING bool_or(x <> 0))
SELECT query_class, (row_number() OVER (PARTITION BY query_class ORDER BY cosine DESC, vector_id))::INT
       AS neighbour_rank,
       vector_id, cosine
FROM (SELECT query_class, vector_id, list_cosine_similarity(q, v) AS cosine FROM means, candidates)
QUALIFY neighbour_rank <= 10
"""

SPELL_VECTOR_POOLING_SQL = f"""
WITH {_LATEST_VECTORS_CTE},
firsts AS (SELECT * FROM newest
    QUALIFY row_number() OVER (PARTITION BY node_id, spell_number ORDER BY sequence_length) <= 5),
axes AS (
    SELECT node_id, spell_number, axis, count(*)::INT AS steps, avg(x) AS mean,
           sqrt(sum(mean * mean) OVER (PARTITION BY node_id, spell_number)) AS norm
    FROM (SELECT *, unnest(v) AS x, generate_subscripts(v, 1) AS axis FROM firsts) GROUP BY node_id, spell_number, axis)
SELECT node_id, spell_number, steps, list(if(norm = 0, 0, mean / norm) ORDER BY axis) AS pooled FROM axes GROUP BY ALL
"""

VECTOR_DOCUMENT_EXPORT_SQL = f"""
WITH {_VECTORS_CTE}
SELECT vector_id, node_id, row_number() OVER (ORDER BY vector_id) - 1 AS group_index,
       group_index // 1500 + 1 AS batch_number, embedding
FROM vectors
"""

CLASSIFICATION_REPORT_SQL = f"""
WITH {_SCORED_CTE},
judged AS (
    SELECT fault_class AS truth, list_position(class_scores, list_max(class_scores)) - 1 AS guess
    FROM scored WHERE fault_class IS NOT NULL),
classes AS (SELECT truth AS c FROM judged UNION SELECT guess FROM judged)
SELECT c::INT AS fault_class, count(*) FILTER (truth = c) AS support, count(*) FILTER (guess = c) AS predicted_rows,
       coalesce(avg((truth = guess)::INT) FILTER (guess = c), 0) AS class_precision,
       coalesce(avg((truth = guess)::INT) FILTER (truth = c), 0) AS class_recall,
       coalesce(2 * class_precision * class_recall / nullif(class_precision + class_recall, 0), 0) AS f1,
       avg((truth = guess)::INT) AS accuracy
FROM classes, judged GROUP BY c
"""

CONFIDENCE_REPORT_SQL = """
WITH chances AS (
    SELECT eval_split, class_scores[fault_class + 1]::DOUBLE AS p FROM spell_vectors
    WHERE fault_class >= 0 AND p BETWEEN 0 AND 1),
banded AS (
    SELECT *, unnest([CASE WHEN p >= 0.7 THEN 'high' WHEN p >= 0.4 THEN 'medium' WHEN p >= 0.1 THEN 'low'
           ELSE 'none' END,
                      'all']) AS confidence_band
    FROM chances)
SELECT eval_split, confidence_band, count(*) AS row_count,
       if(min(p) = 0, 'infinity'::DOUBLE, avg(-ln(nullif(p, 0)))) AS mean_loss, exp(mean_loss) AS perplexity
FROM banded GROUP BY eval_split, confidence_band
"""

CONFORMAL_SETS_SQL = f"""
WITH {_SCORED_CTE},
ranked AS (
    SELECT vector_id, eval_split, fault_class, c, row_number() OVER w AS k,
           sum(score) OVER w + 0.0001 * greatest(0, k - 3) AS mass
    FROM (SELECT *, unnest(class_scores)::DOUBLE AS score, (generate_subscripts(class_scores, 1) - 1)::INT AS c
        FROM scored)
    WINDOW w AS (PARTITION BY vector_id ORDER BY score DESC, c)),
threshold AS (
    SELECT list(mass ORDER BY mass)[least(count(*), ceil(0.9 * (count(*) + 1)))::BIGINT] AS qhat
    FROM ranked WHERE eval_split = 'calibration' AND c = fault_class)
SELECT vector_id, list(c ORDER BY k) AS prediction_set, bool_or(c = fault_class) AS covered, qhat
FROM (SELECT *, lag(mass) OVER (PARTITION BY vector_id ORDER BY k) AS mass_before FROM ranked), threshold
WHERE eval_split = 'test' AND qhat IS NOT NULL AND (k = 1 OR mass_before <= qhat) GROUP BY ALL
"""

CONFORMAL_COVERAGE_SQL = f"""
SELECT count(covered) AS labelled_rows, avg(covered::INT) AS coverage, avg(len(prediction_set)) AS mean_set_size
FROM ({CONFORMAL_SETS_SQL})
"""

CONTRASTIVE_METRICS_SQL = f"""
WITH {_LATEST_VECTORS_CTE},
named AS (
    SELECT *, unnest(json_extract(try_cast(negative_examples AS JSON), '$[*]')) AS negative FROM contrastive_pairs),
sized AS (SELECT *, nullif(sqrt(list_dot_product(v, v)), 0) AS norm FROM newest),
scores AS (
    SELECT pair_id, test_split, coalesce(list_dot_product(q.v, p.v) / (q.norm * p.norm), 0) AS own,
           coalesce(list_dot_product(q.v, n.v) / (q.norm * n.norm), 0) AS other
    FROM named x
    JOIN sized q USING (node_id, spell_number, sequence_length)
    JOIN sized p ON p.node_id = x.node_id AND p.spell_number = x.spell_number
        AND p.sequence_length - 1 = x.sequence_length
    JOIN sized n ON n.node_id = (negative ->> 'NodeId') AND n.spell_number = (negative ->> 'SpellNumber')::INT
                AND n.sequence_length = p.sequence_length)
SELECT pair_id, test_split, count(*)::INT AS negatives, 1 / (1 + count(*) FILTER (other >= own)) AS reciprocal_rank,
       ln(exp(own) + sum(exp(other))) - own AS loss
FROM scores GROUP BY pair_id, test_split, own
"""

CONTRASTIVE_SPLIT_MEANS_SQL = f"""
SELECT test_split, count(*) AS pairs, avg(reciprocal_rank) AS mean_reciprocal_rank, avg(loss) AS mean_loss
FROM ({CONTRASTIVE_METRICS_SQL}) GROUP BY test_split
"""
