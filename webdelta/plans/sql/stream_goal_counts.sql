-- stream_goal_counts: reference result in DuckDB SQL over the raw tables.
WITH occ AS (
    SELECT version, visit_id, loaded_at, UNNEST(CASE WHEN json_valid(goal_ids) THEN CASE WHEN json_type(goal_ids) = 'ARRAY' THEN list_transform(json_extract_string(goal_ids, '$[*]'), lambda e: CASE WHEN regexp_full_match(e, '[0-9]+') THEN TRY_CAST(e AS BIGINT) END) END END) AS goal_id FROM visit_log
)
SELECT version, goal_id, COUNT(*) AS occurrences, COUNT(DISTINCT (visit_id, loaded_at)) AS visits
FROM occ GROUP BY version, goal_id
