-- build_full_metrics: reference result in DuckDB SQL over the raw tables.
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
ht AS (SELECT version, COUNT(*) AS total_hits FROM hit_log GROUP BY version),
uu AS (
    SELECT version, COUNT(DISTINCT client_id) + MAX(CASE WHEN client_id IS NULL THEN 1 ELSE 0 END) AS unique_users
    FROM hit_log GROUP BY version
),
pv AS (
    SELECT version, url, COUNT(page_view_id) AS total FROM hit_log GROUP BY version, url
),
tpc AS (
    SELECT version, CAST(SUM(total) AS BIGINT) AS top_pages_count FROM (
        SELECT version, total, row_number() OVER (PARTITION BY version ORDER BY total DESC, url ASC NULLS LAST) AS rn
        FROM pv) WHERE rn <= 3 GROUP BY version
),
land AS (
    SELECT version, u AS top_landing_page FROM (
        SELECT version, u, row_number() OVER (PARTITION BY version ORDER BY n DESC, u ASC) AS rn FROM (
            SELECT version, COALESCE(start_url, 'unknown') AS u, COUNT(*) AS n FROM visit_log GROUP BY 1, 2))
    WHERE rn = 1
),
ex AS (
    SELECT version, u AS top_exit_page FROM (
        SELECT version, u, row_number() OVER (PARTITION BY version ORDER BY n DESC, u ASC) AS rn FROM (
            SELECT version, COALESCE(end_url, 'unknown') AS u, COUNT(*) AS n FROM visit_log GROUP BY 1, 2))
    WHERE rn = 1
),
gt AS (
    SELECT version,
           CAST(COALESCE(SUM(COALESCE(goals_n, 0)), 0) AS BIGINT) AS goal_visits_total,
           SUM(goals_n * hits_count) FILTER (WHERE hits_count IS NOT NULL) * 1.0
             / NULLIF(SUM(goals_n) FILTER (WHERE hits_count IS NOT NULL), 0) AS goal_avg_steps,
           SUM(goals_n * dur) FILTER (WHERE dur IS NOT NULL)
             / NULLIF(SUM(goals_n) FILTER (WHERE dur IS NOT NULL), 0) AS goal_avg_duration_sec
    FROM v GROUP BY version
),
base AS (
    SELECT vt.*, CAST(COALESCE(ht.total_hits, 0) AS BIGINT) AS total_hits,
           CAST(COALESCE(uu.unique_users, 0) AS BIGINT) AS unique_users,
           CAST(COALESCE(tpc.top_pages_count, 0) AS BIGINT) AS top_pages_count,
           land.top_landing_page, ex.top_exit_page,
           gt.goal_visits_total, gt.goal_avg_steps, gt.goal_avg_duration_sec
    FROM vt LEFT JOIN ht USING (version) LEFT JOIN uu USING (version) LEFT JOIN tpc USING (version)
         LEFT JOIN land USING (version) LEFT JOIN ex USING (version) LEFT JOIN gt USING (version)
),
fm AS (
    SELECT version, total_visits, total_hits, unique_users, new_users, visits_depth_1, visits_depth_2plus,
           top_pages_count, top_landing_page, top_exit_page,
           CASE WHEN total_visits = 0 THEN 0.0 ELSE new_users / total_visits * 100 END AS new_user_rate,
           CASE WHEN total_visits = 0 THEN 0.0 ELSE visits_depth_1 / total_visits * 100 END AS bounce_rate,
           CASE WHEN total_visits = 0 THEN 0.0 ELSE total_hits / total_visits END AS pages_per_visit,
           CASE WHEN total_visits = 0 THEN 0.0 ELSE visits_depth_2plus / total_visits * 100 END AS user_engagement,
           CASE WHEN total_visits = 0 THEN 0.0 ELSE visits_depth_2plus / total_visits * 100 END AS deep_visits_rate,
           CASE WHEN unique_users = 0 THEN 0.0 ELSE total_hits / unique_users END AS hits_per_user,
           CASE WHEN unique_users = 0 THEN 0.0 ELSE total_visits / unique_users END AS visits_per_user,
           CASE WHEN total_visits = 0 THEN 0.0 ELSE total_hits / total_visits END AS avg_pages,
           session_duration_sec,
           goal_visits_total, goal_avg_steps, goal_avg_duration_sec
    FROM base
)
SELECT version, total_visits, total_hits, unique_users, new_users, visits_depth_1, visits_depth_2plus, top_pages_count, top_landing_page, top_exit_page, new_user_rate, bounce_rate, pages_per_visit, user_engagement, deep_visits_rate, hits_per_user, visits_per_user, avg_pages, session_duration_sec FROM fm
