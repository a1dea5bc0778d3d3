-- compare_goal_metrics: reference result in DuckDB SQL over the raw tables.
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
gpairs AS (
    SELECT goal_id, s.metric,
           max(s.value) FILTER (WHERE version = 'v1') AS a, max(s.value) FILTER (WHERE version = 'v2') AS b,
           count(*) FILTER (WHERE version = 'v1') AS na, count(*) FILTER (WHERE version = 'v2') AS nb
    FROM gs, LATERAL (VALUES ('avg_steps', avg_steps), ('avg_duration_sec', avg_duration_sec)) AS s(metric, value)
    WHERE goal_id IS NOT NULL
    GROUP BY goal_id, s.metric
),
gcmp AS (
    SELECT goal_id, metric, a AS v1_value, b AS v2_value, CASE WHEN a IS NULL OR b IS NULL OR isnan(a) OR isnan(b) THEN NULL WHEN a <> 0 THEN (b - a) / a * 100 ELSE 100.0 END AS change_percent,
           COALESCE(abs(CASE WHEN a IS NULL OR b IS NULL OR isnan(a) OR isnan(b) THEN NULL WHEN a <> 0 THEN (b - a) / a * 100 ELSE 100.0 END) > 20, false) AS is_significant
    FROM gpairs WHERE na > 0 AND nb > 0
)
SELECT goal_id, metric, v1_value, v2_value, change_percent, is_significant FROM gcmp
