-- stream_visit_upsert: reference result in DuckDB SQL over the raw tables.
SELECT visit_id, version, counter_id, client_id, watch_ids, is_new_user, visit_date, start_ts, start_ts_utc,
       duration_sec, start_url, end_url, goal_ids, loaded_at
FROM (SELECT *, row_number() OVER (PARTITION BY version, visit_id ORDER BY loaded_at DESC) AS rn FROM visit_log)
WHERE rn = 1
