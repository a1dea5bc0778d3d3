-- unique_users: reference result in DuckDB SQL over the raw tables.
SELECT version,
       COUNT(DISTINCT client_id) + MAX(CASE WHEN client_id IS NULL THEN 1 ELSE 0 END) AS unique_users
FROM hit_log GROUP BY version
