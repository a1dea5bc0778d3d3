-- goal_occurrences: reference result in DuckDB SQL over the raw tables.
WITH p AS (
    SELECT version, visit_id, CASE WHEN json_valid(goal_ids) THEN CASE WHEN json_type(goal_ids) = 'ARRAY' THEN list_transform(json_extract_string(goal_ids, '$[*]'), lambda e: CASE WHEN regexp_full_match(e, '[0-9]+') THEN TRY_CAST(e AS BIGINT) END) END END AS goal_ids FROM visit_log
)
SELECT version, visit_id, CAST(i AS INTEGER) AS position, goal_ids[i] AS goal_id
FROM p, LATERAL (SELECT UNNEST(range(1, len(goal_ids) + 1)) AS i)
WHERE len(goal_ids) > 0
