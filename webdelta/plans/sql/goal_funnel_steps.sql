-- goal_funnel_steps: reference result in DuckDB SQL over the raw tables.
WITH reached AS (
    SELECT version, COALESCE(start_url, 'unknown') AS start_url, UNNEST(list_distinct(CASE WHEN json_valid(goal_ids) THEN CASE WHEN json_type(goal_ids) = 'ARRAY' THEN list_transform(json_extract_string(goal_ids, '$[*]'), lambda e: CASE WHEN regexp_full_match(e, '[0-9]+') THEN TRY_CAST(e AS BIGINT) END) END END)) AS goal_id
    FROM visit_log
),
pages AS (SELECT version, goal_id, start_url, COUNT(*) AS converting_visits FROM reached GROUP BY ALL)
SELECT version, goal_id, start_url, converting_visits,
       CAST(SUM(converting_visits) OVER (PARTITION BY version, goal_id) AS BIGINT) AS goal_visits,
       converting_visits / SUM(converting_visits) OVER (PARTITION BY version, goal_id) * 100 AS share
FROM pages
