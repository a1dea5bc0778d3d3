-- dedupe_hits: reference result in DuckDB SQL over the raw tables.
SELECT DISTINCT ON (version, watch_id) watch_id, version, page_view_id, url, hit_ts, client_id, loaded_at
FROM hit_log
