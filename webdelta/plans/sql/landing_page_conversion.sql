-- landing_page_conversion: reference result in DuckDB SQL over the raw tables.
WITH v AS (
    SELECT *,
           CASE WHEN json_valid(watch_ids) THEN CASE WHEN json_type(watch_ids) = 'ARRAY' THEN CAST(json_array_length(watch_ids) AS INTEGER) END END AS hits_count,
           CASE WHEN regexp_full_match(duration_sec, '[+-]?[0-9]+([.][0-9]+)?') THEN CAST(duration_sec AS DOUBLE) END AS dur,
           CASE WHEN json_valid(goal_ids) THEN CASE WHEN json_type(goal_ids) = 'ARRAY' THEN CAST(json_array_length(goal_ids) AS INTEGER) END END AS goals_n
    FROM visit_log
)
SELECT version, COALESCE(start_url, 'unknown') AS start_url, COUNT(*) AS visits,
       CAST(COUNT(*) FILTER (WHERE goals_n > 0) AS BIGINT) AS converting_visits,
       COUNT(*) FILTER (WHERE goals_n > 0) / COUNT(*) * 100 AS conversion_rate
FROM v GROUP BY 1, 2
