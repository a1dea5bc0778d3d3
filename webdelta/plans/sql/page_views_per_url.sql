-- page_views_per_url: reference result in DuckDB SQL over the raw tables.
WITH pv AS (
    SELECT version, url, COUNT(page_view_id) AS total FROM hit_log GROUP BY version, url
)
SELECT version, url, total FROM pv
