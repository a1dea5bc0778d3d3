-- daily_visit_totals: reference result in DuckDB SQL over the raw tables.
WITH v AS (
    SELECT *,
           CASE WHEN json_valid(watch_ids) THEN CASE WHEN json_type(watch_ids) = 'ARRAY' THEN CAST(json_array_length(watch_ids) AS INTEGER) END END AS hits_count,
           CASE WHEN regexp_full_match(duration_sec, '[+-]?[0-9]+([.][0-9]+)?') THEN CAST(duration_sec AS DOUBLE) END AS dur,
           CASE WHEN json_valid(goal_ids) THEN CASE WHEN json_type(goal_ids) = 'ARRAY' THEN CAST(json_array_length(goal_ids) AS INTEGER) END END AS goals_n
    FROM visit_log
)
SELECT version, visit_date, COUNT(*) AS visits, CAST(COALESCE(SUM(is_new_user), 0) AS BIGINT) AS new_users,
       CAST(COUNT(*) FILTER (WHERE hits_count = 1) AS BIGINT) AS bounces,
       COUNT(*) FILTER (WHERE hits_count = 1) / COUNT(*) * 100 AS bounce_rate,
       COALESCE(SUM(dur), 0) / COUNT(*) AS session_duration_sec
FROM v GROUP BY version, visit_date
