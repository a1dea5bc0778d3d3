-- goal_conversion_rates: reference result in DuckDB SQL over the raw tables.
WITH r AS (
    SELECT version, UNNEST(list_distinct(CASE WHEN json_valid(goal_ids) THEN CASE WHEN json_type(goal_ids) = 'ARRAY' THEN list_transform(json_extract_string(goal_ids, '$[*]'), lambda e: CASE WHEN regexp_full_match(e, '[0-9]+') THEN TRY_CAST(e AS BIGINT) END) END END)) AS goal_id FROM visit_log
),
c AS (SELECT version, goal_id, COUNT(*) AS converting_visits FROM r WHERE goal_id IS NOT NULL GROUP BY 1, 2),
t AS (SELECT version, COUNT(*) AS visits FROM visit_log GROUP BY version)
SELECT c.version, goal_id, converting_visits, t.visits, converting_visits / t.visits * 100 AS conversion_rate
FROM c JOIN t USING (version)
