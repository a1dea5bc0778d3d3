-- visit_totals_as_of: reference result in DuckDB SQL over the raw tables.
WITH days AS (
    SELECT version, CAST(UNNEST(generate_series(MIN(loaded_at::DATE)::TIMESTAMP, MAX(loaded_at::DATE)::TIMESTAMP, INTERVAL 1 DAY)) AS DATE) AS as_of
    FROM visit_log GROUP BY version
),
known AS (
    SELECT d.version, d.as_of, v.is_new_user,
           CASE WHEN json_valid(watch_ids) THEN CASE WHEN json_type(watch_ids) = 'ARRAY' THEN json_array_length(watch_ids) END END AS n,
           CASE WHEN regexp_full_match(duration_sec, '[+-]?[0-9]+([.][0-9]+)?') THEN CAST(duration_sec AS DOUBLE) END AS dur
    FROM days d JOIN visit_log v ON v.version = d.version AND v.loaded_at::DATE <= d.as_of
    QUALIFY row_number() OVER (PARTITION BY d.version, d.as_of, v.visit_id ORDER BY v.loaded_at DESC) = 1
)
SELECT version, as_of, COUNT(*) AS total_visits, CAST(SUM(is_new_user) AS BIGINT) AS new_users,
       CAST(COUNT(*) FILTER (WHERE n = 1) AS BIGINT) AS visits_depth_1,
       CAST(COUNT(*) - COUNT(*) FILTER (WHERE n = 1) AS BIGINT) AS visits_depth_2plus,
       COALESCE(SUM(dur), 0) / COUNT(*) AS session_duration_sec
FROM known GROUP BY version, as_of
