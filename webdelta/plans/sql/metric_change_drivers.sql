-- metric_change_drivers: reference result in DuckDB SQL over the raw tables.
WITH v AS (
    SELECT version, COALESCE(start_url, 'unknown') AS start_url, CAST(counter_id AS VARCHAR) AS counter_id, CAST(is_new_user AS VARCHAR) AS is_new_user,
           100.0 * COALESCE(CASE WHEN json_valid(watch_ids) THEN CASE WHEN json_type(watch_ids) = 'ARRAY' THEN json_array_length(watch_ids) = 1 END END, FALSE)::INT AS bounce_rate,
           100.0 * is_new_user::INT AS new_user_rate,
           COALESCE(CASE WHEN regexp_full_match(duration_sec, '[+-]?[0-9]+([.][0-9]+)?') THEN CAST(duration_sec AS DOUBLE) END, 0.0) AS session_duration_sec
    FROM visit_log WHERE version IN ('v1', 'v2')
),
m AS (UNPIVOT (SELECT version, start_url, counter_id, is_new_user, CAST(bounce_rate AS DOUBLE) AS bounce_rate, CAST(new_user_rate AS DOUBLE) AS new_user_rate, session_duration_sec FROM v)
      ON bounce_rate, new_user_rate, session_duration_sec INTO NAME metric VALUE x),
d AS (UNPIVOT m ON start_url, counter_id, is_new_user INTO NAME dimension VALUE value),
g AS (
    SELECT metric, dimension, value, COUNT(*) FILTER (WHERE version = 'v1') AS n1, COUNT(*) FILTER (WHERE version = 'v2') AS n2,
           AVG(x) FILTER (WHERE version = 'v1') AS mean1, AVG(x) FILTER (WHERE version = 'v2') AS mean2
    FROM d GROUP BY ALL
),
t AS (SELECT metric, COUNT(*) FILTER (WHERE version = 'v1') AS t1, COUNT(*) FILTER (WHERE version = 'v2') AS t2,
             AVG(x) FILTER (WHERE version = 'v1') AS m1, AVG(x) FILTER (WHERE version = 'v2') AS m2 FROM m GROUP BY metric)
SELECT metric, dimension, value, n1 / t1 AS share1, n2 / t2 AS share2, mean1, mean2,
       (COALESCE(mean2, mean1) - COALESCE(mean1, mean2)) * (n1 / t1 + n2 / t2) / 2 AS rate_effect,
       (n2 / t2 - n1 / t1) * (COALESCE(mean1, mean2) + COALESCE(mean2, mean1) - m1 - m2) / 2 AS mix_effect
FROM g JOIN t USING (metric) WHERE t1 > 0 AND t2 > 0
