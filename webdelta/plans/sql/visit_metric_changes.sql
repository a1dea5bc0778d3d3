-- visit_metric_changes: reference result in DuckDB SQL over the raw tables.
WITH v AS (
    SELECT *,
           CASE WHEN json_valid(watch_ids) THEN CASE WHEN json_type(watch_ids) = 'ARRAY' THEN CAST(json_array_length(watch_ids) AS INTEGER) END END AS hits_count,
           CASE WHEN regexp_full_match(duration_sec, '[+-]?[0-9]+([.][0-9]+)?') THEN CAST(duration_sec AS DOUBLE) END AS dur,
           CASE WHEN json_valid(goal_ids) THEN CASE WHEN json_type(goal_ids) = 'ARRAY' THEN CAST(json_array_length(goal_ids) AS INTEGER) END END AS goals_n
    FROM visit_log
),
vt AS (
    SELECT version,
           COUNT(*) AS total_visits,
           CAST(COALESCE(SUM(is_new_user), 0) AS BIGINT) AS new_users,
           CAST(COUNT(*) FILTER (WHERE hits_count = 1) AS BIGINT) AS visits_depth_1,
           CAST(COUNT(*) - COUNT(*) FILTER (WHERE hits_count = 1) AS BIGINT) AS visits_depth_2plus,
           COALESCE(SUM(dur), 0) / COUNT(*) AS session_duration_sec
    FROM v GROUP BY version
),
fm AS (
    SELECT *, new_users / total_visits * 100 AS new_user_rate, visits_depth_1 / total_visits * 100 AS bounce_rate,
           visits_depth_2plus / total_visits * 100 AS user_engagement,
           visits_depth_2plus / total_visits * 100 AS deep_visits_rate
    FROM vt
),
lng AS (
    SELECT fm.version, s.metric, s.value
    FROM fm, LATERAL (VALUES
        ('total_visits', CAST(total_visits AS DOUBLE)),
        ('new_users', CAST(new_users AS DOUBLE)),
        ('visits_depth_1', CAST(visits_depth_1 AS DOUBLE)),
        ('visits_depth_2plus', CAST(visits_depth_2plus AS DOUBLE)),
        ('session_duration_sec', CAST(session_duration_sec AS DOUBLE)),
        ('new_user_rate', CAST(new_user_rate AS DOUBLE)),
        ('bounce_rate', CAST(bounce_rate AS DOUBLE)),
        ('user_engagement', CAST(user_engagement AS DOUBLE)),
        ('deep_visits_rate', CAST(deep_visits_rate AS DOUBLE))) AS s(metric, value)
),
pairs AS (
    SELECT metric, max(value) FILTER (WHERE version = 'v1') AS a, max(value) FILTER (WHERE version = 'v2') AS b
    FROM lng GROUP BY metric
    HAVING count(*) FILTER (WHERE version = 'v1') > 0 AND count(*) FILTER (WHERE version = 'v2') > 0
),
cmp AS (
    SELECT metric, a AS v1_value, b AS v2_value, CASE WHEN a IS NULL OR b IS NULL OR isnan(a) OR isnan(b) THEN NULL WHEN a <> 0 THEN (b - a) / abs(a) * 100 WHEN b <> 0 THEN 100.0 ELSE 0.0 END AS change_percent FROM pairs
),
cmpf AS (
    SELECT *, COALESCE(abs(change_percent) > 20, false) AS is_significant FROM cmp
),
graded AS (
    SELECT *, CASE WHEN v1_value IS NOT NULL AND v2_value IS NOT NULL AND v1_value <> 0
                   THEN abs(100 - (v2_value * 100) / v1_value) END AS abs_change
    FROM cmpf
)
SELECT metric, v1_value, v2_value, change_percent, is_significant, abs_change, CASE WHEN abs_change > 70 THEN 'critical' WHEN abs_change >= 30 THEN 'serious' WHEN abs_change < 30 THEN 'minor' END AS severity
FROM graded
