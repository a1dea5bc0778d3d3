-- page_transitions: reference result in DuckDB SQL over the raw tables.
WITH latest AS (
    SELECT version, visit_id, CASE WHEN json_valid(watch_ids) THEN CASE WHEN json_type(watch_ids) = 'ARRAY' THEN list_transform(json_extract_string(watch_ids, '$[*]'), lambda e: CASE WHEN regexp_full_match(e, '[0-9]+') THEN TRY_CAST(e AS BIGINT) END) END END AS ids
    FROM visit_log QUALIFY row_number() OVER (PARTITION BY version, visit_id ORDER BY loaded_at DESC) = 1
),
steps AS (SELECT version, visit_id, UNNEST(ids) AS watch_id, UNNEST(range(len(ids))) AS place FROM latest),
urls AS (SELECT DISTINCT version, watch_id, COALESCE(url, 'unknown') AS url FROM hit_log),
moves AS (
    SELECT version, visit_id, url AS from_url, lead(url) OVER (PARTITION BY version, visit_id ORDER BY place) AS to_url
    FROM steps JOIN urls USING (version, watch_id)
),
counts AS (
    SELECT version, from_url, to_url, COUNT(*) AS transitions, COUNT(DISTINCT visit_id) AS visits
    FROM moves WHERE to_url IS NOT NULL GROUP BY ALL
)
SELECT *, transitions / SUM(transitions) OVER (PARTITION BY version, from_url) * 100 AS share FROM counts
