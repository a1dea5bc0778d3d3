-- top_pages: reference result in DuckDB SQL over the raw tables.
WITH pv AS (
    SELECT version, url, COUNT(page_view_id) AS total FROM hit_log GROUP BY version, url
)
SELECT version, CAST(rn AS INTEGER) AS rank, url, total FROM (
    SELECT *, row_number() OVER (PARTITION BY version ORDER BY total DESC, url ASC NULLS LAST) AS rn FROM pv)
WHERE rn <= 10
