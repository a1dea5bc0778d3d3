-- ingest_hits: reference result in DuckDB SQL over the raw tables.
SELECT version, watch_id, page_view_id, url, hit_ts, client_id, page_view_id IS NOT NULL AS is_page_view, loaded_at
FROM hit_log
