-- build_page_stats: reference result in DuckDB SQL over the raw tables.
WITH latest AS (
    SELECT version, visit_id,
           CASE WHEN json_valid(watch_ids) THEN CASE WHEN json_type(watch_ids) = 'ARRAY' THEN list_transform(json_extract_string(watch_ids, '$[*]'), lambda e: CASE WHEN regexp_full_match(e, '[0-9]+') THEN TRY_CAST(e AS BIGINT) END) END END AS ids,
           COALESCE(CASE WHEN json_valid(goal_ids) THEN CASE WHEN json_type(goal_ids) = 'ARRAY' THEN json_array_length(goal_ids) > 0 END END, FALSE) AS converts
    FROM visit_log QUALIFY row_number() OVER (PARTITION BY version, visit_id ORDER BY loaded_at DESC) = 1
),
steps AS (SELECT version, visit_id, converts, len(ids) = 1 AS bounced, UNNEST(ids) AS watch_id, UNNEST(range(len(ids))) AS place FROM latest),
urls AS (SELECT DISTINCT version, watch_id, COALESCE(url, 'unknown') AS page, hit_ts FROM hit_log),
w AS (
    SELECT *, date_diff('microsecond', hit_ts, lead(hit_ts) OVER o) AS s,
           row_number() OVER o AS k, COUNT(*) OVER (PARTITION BY version, visit_id) AS pages
    FROM steps JOIN urls USING (version, watch_id) WINDOW o AS (PARTITION BY version, visit_id ORDER BY place)
),
sessions AS (SELECT version, page, COUNT(*) AS sessions, COUNT(*) FILTER (WHERE converts) AS conversions, AVG(pages) AS pages_per_session
             FROM (SELECT DISTINCT version, page, visit_id, converts, pages FROM w) GROUP BY ALL)
SELECT version, page, COUNT(*) AS views, ANY_VALUE(sessions), ANY_VALUE(conversions), SUM(s) FILTER (WHERE s >= 0) / (COUNT(*) FILTER (WHERE s >= 0) * 1e6) AS time_on_page_avg,
       COALESCE(COUNT(*) FILTER (WHERE k = 1 AND bounced) / NULLIF(COUNT(*) FILTER (WHERE k = 1), 0), 0) AS bounce_rate,
       COUNT(*) FILTER (WHERE k = pages) / COUNT(*) AS exit_rate, ANY_VALUE(pages_per_session)
FROM w JOIN sessions USING (version, page) GROUP BY version, page
