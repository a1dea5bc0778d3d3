-- stream_hourly_hits: reference result in DuckDB SQL over the raw tables.
SELECT version, date_trunc('hour', hit_ts) AS hour_start, COUNT(*) AS hits, COUNT(DISTINCT client_id) AS users
FROM hit_log WHERE hit_ts IS NOT NULL GROUP BY 1, 2
