-- build_url_metrics: reference result in DuckDB SQL over the raw tables.
WITH v AS (
    SELECT *,
           CASE WHEN json_valid(watch_ids) THEN CASE WHEN json_type(watch_ids) = 'ARRAY' THEN CAST(json_array_length(watch_ids) AS INTEGER) END END AS hits_count,
           CASE WHEN regexp_full_match(duration_sec, '[+-]?[0-9]+([.][0-9]+)?') THEN CAST(duration_sec AS DOUBLE) END AS dur,
           CASE WHEN json_valid(goal_ids) THEN CASE WHEN json_type(goal_ids) = 'ARRAY' THEN CAST(json_array_length(goal_ids) AS INTEGER) END END AS goals_n
    FROM visit_log
),
ev AS (
    SELECT version, start_url AS url, 0 AS h, 1 AS vis, CASE WHEN hits_count = 1 THEN 1 ELSE 0 END AS b
    FROM v WHERE regexp_matches(start_url, '^https?://(www[.])?fernbrook[.]example')
    UNION ALL
    SELECT version, url, 1, 0, 0 FROM hit_log WHERE regexp_matches(url, '^https?://(www[.])?fernbrook[.]example')
),
um AS (
    SELECT version, url, CAST(SUM(h) AS BIGINT) AS page_hits, CAST(SUM(vis) AS BIGINT) AS page_visits,
           CAST(SUM(b) AS BIGINT) AS page_bounces
    FROM ev GROUP BY version, url
),
uma AS (
    SELECT version, url, page_hits, page_visits, page_bounces,
           CASE WHEN page_visits = 0 THEN 0.0 ELSE page_bounces / page_visits * 100 END AS bounce_rate,
           CASE WHEN page_visits = 0 THEN 0.0 ELSE page_hits / page_visits END AS avg_pages_per_visit
    FROM um
)
SELECT version, url, page_hits, page_visits, page_bounces, bounce_rate, avg_pages_per_visit FROM (
    SELECT *, row_number() OVER (PARTITION BY version ORDER BY page_hits DESC, url ASC) AS rn FROM uma)
WHERE rn <= 200
