-- hit_totals: reference result in DuckDB SQL over the raw tables.
SELECT version, COUNT(*) AS total_hits FROM hit_log GROUP BY version
