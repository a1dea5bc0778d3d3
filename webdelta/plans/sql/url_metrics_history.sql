-- url_metrics_history: reference result in DuckDB SQL over the raw tables.
WITH entries AS (
    SELECT version, start_url AS url, watch_ids FROM visit_log
    UNION ALL SELECT 'v3', startURL, watchIDs FROM visits_v3
    UNION ALL SELECT 'v4', startURL, watchIDs FROM visits_v4
),
seen AS (SELECT version, url FROM hit_log UNION ALL SELECT 'v3', URL FROM hits_v3 UNION ALL SELECT 'v4', URL FROM hits_v4),
events AS (
    SELECT version, url, 0 AS h, 1 AS v,
           CASE WHEN json_valid(watch_ids) THEN CASE WHEN json_type(watch_ids) = 'ARRAY' AND json_array_length(watch_ids) = 1 THEN 1 END END AS b
    FROM entries
    UNION ALL SELECT version, url, 1, 0, 0 FROM seen
),
sums AS (
    SELECT url, version, SUM(h) AS h, SUM(v) AS v, COALESCE(SUM(b), 0) AS b
    FROM events WHERE regexp_matches(url, '^https?://(www[.])?fernbrook[.]example') GROUP BY ALL
),
grid AS (
    SELECT url, version, version_no
    FROM (SELECT DISTINCT url FROM sums), (VALUES ('v1', 1), ('v2', 2), ('v3', 3), ('v4', 4)) AS l(version, version_no)
)
SELECT url, version, version_no, CAST(COALESCE(h, 0) AS BIGINT) AS page_hits, CAST(COALESCE(v, 0) AS BIGINT) AS page_visits,
       CAST(COALESCE(b, 0) AS BIGINT) AS page_bounces,
       CASE WHEN v > 0 THEN b / v * 100 ELSE 0.0 END AS bounce_rate,
       CASE WHEN v > 0 THEN h / v ELSE 0.0 END AS avg_pages_per_visit
FROM grid LEFT JOIN sums USING (url, version)
