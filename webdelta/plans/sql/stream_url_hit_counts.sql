-- stream_url_hit_counts: reference result in DuckDB SQL over the raw tables.
SELECT version, url, COUNT(*) AS hits, COUNT(page_view_id) AS page_views FROM hit_log GROUP BY version, url
