-- exit_page_counts: reference result in DuckDB SQL over the raw tables.
WITH v AS (
    SELECT *,
           CASE WHEN json_valid(watch_ids) THEN CASE WHEN json_type(watch_ids) = 'ARRAY' THEN CAST(json_array_length(watch_ids) AS INTEGER) END END AS hits_count,
           CASE WHEN regexp_full_match(duration_sec, '[+-]?[0-9]+([.][0-9]+)?') THEN CAST(duration_sec AS DOUBLE) END AS dur,
           CASE WHEN json_valid(goal_ids) THEN CASE WHEN json_type(goal_ids) = 'ARRAY' THEN CAST(json_array_length(goal_ids) AS INTEGER) END END AS goals_n
    FROM visit_log
),
c AS (
    SELECT version, COALESCE(end_url, 'unknown') AS exit_url, COUNT(*) AS exits,
           CAST(COUNT(*) FILTER (WHERE hits_count = 1) AS BIGINT) AS bounces
    FROM v GROUP BY 1, 2
),
t AS (SELECT version, COUNT(*) AS n FROM visit_log GROUP BY version)
SELECT c.version, exit_url, exits, bounces, exits / t.n * 100 AS exit_share FROM c JOIN t USING (version)
