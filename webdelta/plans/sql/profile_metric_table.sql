-- profile_metric_table: reference result in DuckDB SQL over the raw tables.
SELECT COUNT(*) AS total_rows, 25 AS total_columns,
       ['page_id', 'version', 'page', 'sessions', 'clicks', 'time_on_page_avg', 'bounce_rate', 'exit_rate', 'scroll_25', 'scroll_50', 'scroll_75', 'scroll_100', 'pages_per_session', 'search_usage_pct', 'conversions', 'back_button_clicks', 'time_to_first_click', 'form_started', 'form_abandoned', 'field_errors', 'time_to_complete_form', 'field_focuses', 'funnel_step_1', 'funnel_step_2', 'funnel_step_3'] AS columns,
       ['bigint', 'string', 'string', 'bigint', 'bigint', 'double', 'double', 'double', 'double', 'double', 'double', 'double', 'double', 'double', 'bigint', 'bigint', 'double', 'bigint', 'bigint', 'bigint', 'double', 'bigint', 'bigint', 'bigint', 'bigint'] AS data_types,
       list_sort(list(DISTINCT version) FILTER (WHERE version IS NOT NULL)) AS versions_found,
       ['dwell_time'] AS missing
FROM page_stats
