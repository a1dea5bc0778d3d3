-- recover_missing_visits: reference result in DuckDB SQL over the raw tables.
WITH listed AS (SELECT version, UNNEST(CASE WHEN json_valid(watch_ids) THEN CASE WHEN json_type(watch_ids) = 'ARRAY' THEN list_transform(json_extract_string(watch_ids, '$[*]'), lambda e: CASE WHEN regexp_full_match(e, '[0-9]+') THEN TRY_CAST(e AS BIGINT) END) END END) AS watch_id FROM visit_log),
orphans AS (
    SELECT DISTINCT version, watch_id, client_id, hit_ts, url FROM hit_log h
    WHERE client_id IS NOT NULL AND hit_ts IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM listed l WHERE l.version = h.version AND l.watch_id = h.watch_id)
),
marked AS (
    SELECT *, hit_ts - lag(hit_ts) OVER (PARTITION BY version, client_id ORDER BY hit_ts, watch_id) > INTERVAL 30 MINUTE AS starts
    FROM orphans
),
numbered AS (
    SELECT *, COUNT(*) FILTER (starts) OVER (PARTITION BY version, client_id ORDER BY hit_ts, watch_id) AS n FROM marked
)
SELECT version, client_id, MIN(hit_ts) AS start_ts, MAX(hit_ts) AS end_ts,
       date_diff('microsecond', MIN(hit_ts), MAX(hit_ts)) / 1e6 AS duration_sec,
       list(watch_id ORDER BY hit_ts, watch_id) AS watch_ids, CAST(COUNT(*) AS INTEGER) AS hits_count,
       COUNT(*) = 1 AS is_bounce,
       list(COALESCE(url, 'unknown') ORDER BY hit_ts, watch_id)[1] AS start_url,
       list(COALESCE(url, 'unknown') ORDER BY hit_ts, watch_id)[-1] AS end_url
FROM numbered GROUP BY version, client_id, n
