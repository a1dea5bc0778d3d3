-- goal_totals: reference result in DuckDB SQL over the raw tables.
WITH v AS (
    SELECT *,
           CASE WHEN json_valid(watch_ids) THEN CASE WHEN json_type(watch_ids) = 'ARRAY' THEN CAST(json_array_length(watch_ids) AS INTEGER) END END AS hits_count,
           CASE WHEN regexp_full_match(duration_sec, '[+-]?[0-9]+([.][0-9]+)?') THEN CAST(duration_sec AS DOUBLE) END AS dur,
           CASE WHEN json_valid(goal_ids) THEN CASE WHEN json_type(goal_ids) = 'ARRAY' THEN CAST(json_array_length(goal_ids) AS INTEGER) END END AS goals_n
    FROM visit_log
),
gt AS (
    SELECT version,
           CAST(COALESCE(SUM(COALESCE(goals_n, 0)), 0) AS BIGINT) AS goal_visits_total,
           SUM(goals_n * hits_count) FILTER (WHERE hits_count IS NOT NULL) * 1.0
             / NULLIF(SUM(goals_n) FILTER (WHERE hits_count IS NOT NULL), 0) AS goal_avg_steps,
           SUM(goals_n * dur) FILTER (WHERE dur IS NOT NULL)
             / NULLIF(SUM(goals_n) FILTER (WHERE dur IS NOT NULL), 0) AS goal_avg_duration_sec
    FROM v GROUP BY version
)
SELECT version, goal_visits_total, goal_avg_steps, goal_avg_duration_sec FROM gt
