-- url_hit_counts: reference result in DuckDB SQL over the raw tables.
SELECT version, url, COUNT(*) AS page_hits FROM hit_log
WHERE regexp_matches(url, '^https?://(www[.])?fernbrook[.]example') GROUP BY version, url
