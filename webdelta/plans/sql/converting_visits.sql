-- converting_visits: reference result in DuckDB SQL over the raw tables.
WITH p AS (
    SELECT version, visit_id, CASE WHEN json_valid(goal_ids) THEN CASE WHEN json_type(goal_ids) = 'ARRAY' THEN list_transform(json_extract_string(goal_ids, '$[*]'), lambda e: CASE WHEN regexp_full_match(e, '[0-9]+') THEN TRY_CAST(e AS BIGINT) END) END END AS goal_ids, CASE WHEN json_valid(watch_ids) THEN CASE WHEN json_type(watch_ids) = 'ARRAY' THEN CAST(json_array_length(watch_ids) AS INTEGER) END END AS hits_count
    FROM visit_log
)
SELECT version, visit_id, goal_ids, CAST(len(goal_ids) AS INTEGER) AS goals_count, hits_count
FROM p WHERE len(goal_ids) > 0
