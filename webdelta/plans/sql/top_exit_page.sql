-- top_exit_page: reference result in DuckDB SQL over the raw tables.
SELECT version, u AS top_exit_page, n AS visits FROM (
    SELECT version, u, n, row_number() OVER (PARTITION BY version ORDER BY n DESC, u ASC) AS rn FROM (
        SELECT version, COALESCE(end_url, 'unknown') AS u, COUNT(*) AS n FROM visit_log GROUP BY 1, 2))
WHERE rn = 1
