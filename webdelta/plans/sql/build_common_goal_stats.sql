-- build_common_goal_stats: reference result in DuckDB SQL over the raw tables.
WITH v AS (
    SELECT *,
           CASE WHEN json_valid(watch_ids) THEN CASE WHEN json_type(watch_ids) = 'ARRAY' THEN CAST(json_array_length(watch_ids) AS INTEGER) END END AS hits_count,
           CASE WHEN regexp_full_match(duration_sec, '[+-]?[0-9]+([.][0-9]+)?') THEN CAST(duration_sec AS DOUBLE) END AS dur,
           CASE WHEN json_valid(goal_ids) THEN CASE WHEN json_type(goal_ids) = 'ARRAY' THEN CAST(json_array_length(goal_ids) AS INTEGER) END END AS goals_n
    FROM visit_log
),
occ AS (
    SELECT version, visit_id, hits_count, dur, UNNEST(CASE WHEN json_valid(goal_ids) THEN CASE WHEN json_type(goal_ids) = 'ARRAY' THEN list_transform(json_extract_string(goal_ids, '$[*]'), lambda e: CASE WHEN regexp_full_match(e, '[0-9]+') THEN TRY_CAST(e AS BIGINT) END) END END) AS goal_id FROM v
),
gs AS (
    SELECT version, goal_id, AVG(hits_count) AS avg_steps, AVG(dur) AS avg_duration_sec
    FROM occ GROUP BY version, goal_id
),
common AS (
    SELECT goal_id FROM gs WHERE goal_id IS NOT NULL AND version IN ('v1', 'v2')
    GROUP BY goal_id HAVING count(DISTINCT version) = 2
)
SELECT version, goal_id, avg_steps, avg_duration_sec FROM gs
WHERE version IN ('v1', 'v2') AND goal_id IN (SELECT goal_id FROM common)
