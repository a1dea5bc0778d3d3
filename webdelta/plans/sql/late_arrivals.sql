-- late_arrivals: reference result in DuckDB SQL over the raw tables.
WITH r AS (
    SELECT 'visits' AS source, version, CAST(floor(epoch_us(loaded_at - start_ts) / 86400000000.0) AS INTEGER) AS lag_days FROM visit_log
    UNION ALL
    SELECT 'hits', version, CAST(floor(epoch_us(loaded_at - hit_ts) / 86400000000.0) AS INTEGER) FROM hit_log
)
SELECT source, version, lag_days, COUNT(*) AS rows FROM r GROUP BY 1, 2, 3
