-- compare_page_stats: reference result in DuckDB SQL over the raw tables.
WITH ps AS (SELECT DISTINCT * FROM page_stats WHERE version IN ('v1', 'v2')),
lng AS (
    SELECT ps.page_id, ps.version, ps.page, s.metric, s.value FROM ps, LATERAL (VALUES
        ('sessions', CAST(sessions AS DOUBLE)),
        ('clicks', CAST(clicks AS DOUBLE)),
        ('time_on_page_avg', CAST(time_on_page_avg AS DOUBLE)),
        ('bounce_rate', CAST(bounce_rate AS DOUBLE)),
        ('exit_rate', CAST(exit_rate AS DOUBLE)),
        ('scroll_25', CAST(scroll_25 AS DOUBLE)),
        ('scroll_50', CAST(scroll_50 AS DOUBLE)),
        ('scroll_75', CAST(scroll_75 AS DOUBLE)),
        ('scroll_100', CAST(scroll_100 AS DOUBLE)),
        ('pages_per_session', CAST(pages_per_session AS DOUBLE)),
        ('search_usage_pct', CAST(search_usage_pct AS DOUBLE)),
        ('conversions', CAST(conversions AS DOUBLE)),
        ('back_button_clicks', CAST(back_button_clicks AS DOUBLE)),
        ('time_to_first_click', CAST(time_to_first_click AS DOUBLE)),
        ('form_started', CAST(form_started AS DOUBLE)),
        ('form_abandoned', CAST(form_abandoned AS DOUBLE)),
        ('field_errors', CAST(field_errors AS DOUBLE)),
        ('time_to_complete_form', CAST(time_to_complete_form AS DOUBLE)),
        ('field_focuses', CAST(field_focuses AS DOUBLE)),
        ('funnel_step_1', CAST(funnel_step_1 AS DOUBLE)),
        ('funnel_step_2', CAST(funnel_step_2 AS DOUBLE)),
        ('funnel_step_3', CAST(funnel_step_3 AS DOUBLE))) AS s(metric, value)
),
pairs AS (
    SELECT page_id, metric, max(page) FILTER (WHERE version = 'v1') AS page,
           max(value) FILTER (WHERE version = 'v1') AS a, max(value) FILTER (WHERE version = 'v2') AS b,
           count(*) FILTER (WHERE version = 'v1') AS na, count(*) FILTER (WHERE version = 'v2') AS nb
    FROM lng GROUP BY page_id, metric
)
SELECT page_id, page, metric, a AS v1_value, b AS v2_value, CASE WHEN a IS NULL OR b IS NULL OR isnan(a) OR isnan(b) THEN NULL WHEN a <> 0 THEN (b - a) / abs(a) * 100 WHEN b <> 0 THEN 100.0 ELSE 0.0 END AS change_percent,
       COALESCE(abs(CASE WHEN a IS NULL OR b IS NULL OR isnan(a) OR isnan(b) THEN NULL WHEN a <> 0 THEN (b - a) / abs(a) * 100 WHEN b <> 0 THEN 100.0 ELSE 0.0 END) > 20, false) AS is_significant
FROM pairs WHERE na > 0 AND nb > 0
