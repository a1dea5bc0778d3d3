-- filter_site_hits: reference result in DuckDB SQL over the raw tables.
SELECT watch_id, version, page_view_id, url, hit_ts, client_id, loaded_at
FROM hit_log WHERE regexp_matches(url, '^https?://(www[.])?fernbrook[.]example')
