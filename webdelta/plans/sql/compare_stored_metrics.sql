WITH stored AS (
    SELECT DISTINCT run_id, version,
           CAST(COLUMNS(* EXCLUDE (run_id, version, top_landing_page, top_exit_page)) AS DOUBLE)
    FROM metric_store
    WHERE version IN ('v1', 'v2')
), named AS (
    FROM stored UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS(* EXCLUDE (run_id, version))))
), paired AS (
    SELECT a.run_id, a.metric, a.value AS v1_value, b.value AS v2_value,
           CASE WHEN a.value IS NULL OR b.value IS NULL OR isnan(a.value) OR isnan(b.value) THEN NULL
                WHEN a.value = 0 THEN CASE WHEN b.value <> 0 THEN 100.0 ELSE 0.0 END
                ELSE (b.value - a.value) / abs(a.value) * 100 END AS change_percent
    FROM named a JOIN named b ON a.run_id = b.run_id AND a.metric = b.metric
    WHERE a.version = 'v1' AND b.version = 'v2'
)
SELECT *, coalesce(abs(change_percent) > 20, false) AS is_significant FROM paired
