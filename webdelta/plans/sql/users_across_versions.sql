-- users_across_versions: reference result in DuckDB SQL over the raw tables.
WITH c AS (
    SELECT client_id, max(CASE WHEN version = 'v1' THEN 1 ELSE 0 END) AS a, max(CASE WHEN version = 'v2' THEN 1 ELSE 0 END) AS b
    FROM hit_log WHERE client_id IS NOT NULL AND version IN ('v1', 'v2') GROUP BY client_id
)
SELECT 'only_v1' AS segment, CAST(count(*) FILTER (WHERE a = 1 AND b = 0) AS BIGINT) AS users FROM c
UNION ALL SELECT 'only_v2', CAST(count(*) FILTER (WHERE a = 0 AND b = 1) AS BIGINT) FROM c
UNION ALL SELECT 'both', CAST(count(*) FILTER (WHERE a = 1 AND b = 1) AS BIGINT) FROM c
