"""DuckDB SQL queries that produce the expected results for the text jobs."""

_TOKEN = r"'[^ \t\n\v\f\r]+'"
_WHITE_SPACE = "chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || ' '"
_WITHOUT_SERIALS = r"regexp_replace(resolution_details, '\w*(\d\w|\w\d)\w*', '', 'g')"

TOKEN_LENGTH_STATS_SQL = f"""
WITH counts AS (
    SELECT task_source, text_column, count(*) AS n,
           list_sort(list(len(regexp_extract_all(body, {_TOKEN}))::INT)) AS sizes
    FROM (UNPIVOT instruction_examples ON inputs, targets INTO NAME text_column VALUE body) GROUP BY ALL)
SELECT task_source, text_column, n AS texts, sizes[1] AS min_tokens, sizes[n // 2 + 1] AS median_tokens,
       sizes[least(round_even(99 * n / 100, 0)::BIGINT + 1, n)] AS p99_tokens,
       sizes[least(round_even(999 * n / 1000, 0)::BIGINT + 1, n)] AS p999_tokens, sizes[n] AS max_tokens
FROM counts
"""

SEQ2SEQ_TOKENISE_SQL = f"""
WITH texts AS (
    SELECT example_id, side, regexp_extract_all(coalesce(body, ''), {_TOKEN}) AS tokens
    FROM instruction_examples UNPIVOT INCLUDE NULLS (body FOR side IN (inputs, targets))),
vocabulary AS (
    SELECT token, row_number() OVER (ORDER BY count(*) DESC, token) + 1 AS id
    FROM (SELECT unnest(tokens) AS token FROM texts) GROUP BY token QUALIFY id <= 5001),
widths AS (
    SELECT side, least(list_sort(list(len(tokens)))[least(round_even(99 * count(*) / 100, 0)::BIGINT + 1, count(*))],
           512)
                     AS width
    FROM texts GROUP BY side),
slots AS (
    SELECT example_id, side, unnest(range(width)) AS slot, unnest(tokens[:width]) AS token
    FROM texts JOIN widths USING (side)),
coded AS (SELECT *, if(token IS NULL, NULL, coalesce(id, 1))::INT AS code FROM slots LEFT JOIN vocabulary USING (token))
SELECT example_id, list(coalesce(code, 0) ORDER BY slot) FILTER (side = 'inputs') AS input_ids,
       list((code IS NOT NULL)::INT ORDER BY slot) FILTER (side = 'inputs') AS attention_mask,
       list(coalesce(code, -100) ORDER BY slot) FILTER (side = 'targets') AS labels
FROM coded GROUP BY example_id
"""

TOKEN_BLOCK_PACKING_SQL = f"""
WITH words AS (
    SELECT source, doc_id, unnest(found) AS token, generate_subscripts(found, 1) AS place
    FROM (SELECT source, doc_id, regexp_extract_all(text, {_TOKEN}) AS found FROM documents))
SELECT source, running // 568 AS block_number, min(doc_id) AS first_doc_id, list(token ORDER BY running) AS tokens
FROM (SELECT *, row_number() OVER (PARTITION BY source ORDER BY doc_id, place) - 1 AS running FROM words)
GROUP BY ALL HAVING count(*) = 568
"""

DAILY_TICKET_PROMPTS_SQL = rf"""
WITH latest AS (
    SELECT ticket_id, rev, left(coalesce(resolutions_json, ''), 256) AS answer,
           regexp_replace(replace({_WITHOUT_SERIALS}, chr(160), ''), '\n|\t|&nbsp', ' ', 'g') AS spaced
    FROM ticket_revisions
    WHERE ticket_state = 'Resolved' AND device_state = 'Production' AND resolution_details <> ''
      AND work_end_at > (SELECT max(changed_at) FROM ticket_revisions) - INTERVAL 14 DAY
    QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY rev DESC) = 1)
SELECT ticket_id, task, rev, trim(regexp_replace(spaced, '[ \t\n\v\f\r]{{2,}}', ' ', 'g'), ' ') AS notes, answer,
       E'<|system|>\n' || instruction || E'</s>\n<|user|>\nTicket Notes:\n' || notes
           || if(task = 'JSON Accuracy', E'\n\nJSON Data:\n' || answer, '') || E'</s>\n<|assistant|>\n' AS prompt
FROM latest, (VALUES ('JSON Prediction', 'Describe the repair as JSON.'),
                     ('JSON Accuracy', 'Score the JSON against the notes.')) tasks(task, instruction)
"""

# Excludes the random split, which cannot be reproduced in SQL.
RENDERED_NOTES_SQL = rf"""
SELECT DISTINCT {_WITHOUT_SERIALS} AS notes, resolutions_json AS answer,
       '<START_Q>' || notes || '<END_Q><START_A>' || answer || '<END_A>' AS tag_text,
       E'<s>[INST] <<SYS>>\nDescribe the repair as JSON.<</SYS>>\nText: ' || notes || E' [/INST]\nOutput: ' || answer
           || ' </s>' AS instruct_text
FROM ticket_revisions WHERE review_score = 5 AND resolution_details IS NOT NULL AND resolutions_json IS NOT NULL
"""

# Excludes the shuffle position, which cannot be reproduced in SQL.
RENDERED_CHATS_SQL = r"""
WITH scored AS (
    SELECT DISTINCT ticket_id, rev, E'Ticket Notes:\n' || resolution_details AS notes, resolutions_json AS j,
           review_score
    FROM ticket_revisions WHERE notes IS NOT NULL AND j IS NOT NULL AND review_score IS NOT NULL),
turns AS (
    SELECT ticket_id, rev, 'JSON Prediction' AS task, 'Describe the repair as JSON.' AS s, notes AS u,
           E'JSON Structure:\n' || j AS a
    FROM scored
    UNION ALL
    SELECT ticket_id, rev, 'JSON Accuracy', 'Score the JSON against the notes.', notes || E'\n\nJSON Data:\n' || j,
           E'Correct Score:\n' || if(review_score = 5, '1', '0')
    FROM scored)
SELECT ticket_id, rev, task,
       [{role: 'system', content: s}, {role: 'user', content: u}, {role: 'assistant', content: a}] AS messages,
       E'<|system|>\n' || s || E'</s>\n<|user|>\n' || u || E'</s>\n<|assistant|>\n' || a || E'</s>\n' AS chat_text
FROM turns
"""

_ANSWERS_CTE = """
answers AS (
    SELECT DISTINCT ticket_id, rev, prompt_style, resolutions_json AS y_true,
           if(prompt_style = 'instruct',
              trim(split_part(model_output, '[/INST]', -1), ' ')
                  .replace('Output: ', '').replace('output: ', '').replace(chr(10), ''),
              trim(split_part(split_part(model_output, '<START_A>', -1), '<END_A>', 1), ' ')) AS y_pred
    FROM ticket_revisions WHERE model_output IS NOT NULL AND resolutions_json IS NOT NULL)
"""

COMPLETION_ROUGE_SQL = f"""
WITH {_ANSWERS_CTE},
words AS (
    SELECT *, [lower(w) FOR w IN regexp_extract_all(y_pred, '[A-Za-z0-9]+')] AS said,
           [lower(w) FOR w IN regexp_extract_all(y_true, '[A-Za-z0-9]+')] AS meant
    FROM answers),
counted AS (
    SELECT *, list_sum([least(len([x FOR x IN said IF x = w]), len([x FOR x IN meant IF x = w]))
                        FOR w IN list_distinct(meant)]) AS shared
    FROM words)
SELECT ticket_id, rev, y_pred, coalesce(shared / nullif(len(said), 0), 0) AS rouge_precision,
       coalesce(shared / nullif(len(meant), 0), 0) AS rouge_recall
FROM counted
"""

COMPLETION_MATCH_SCORES_SQL = f"""
WITH {_ANSWERS_CTE}
SELECT prompt_style, count(*) AS examples,
       count(*) FILTER (trim(y_pred, {_WHITE_SPACE}) = trim(y_true, {_WHITE_SPACE})) AS exact_matches,
       sum(len(list_intersect([trim(item, {_WHITE_SPACE}) FOR item IN string_split(y_pred, ',')],
                              [trim(item, {_WHITE_SPACE}) FOR item IN string_split(y_true, ',')])))::BIGINT
                                  AS shared_items
FROM answers GROUP BY prompt_style
"""
