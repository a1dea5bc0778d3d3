-- import_version_exports: reference result in DuckDB SQL over the raw tables.
WITH renamed AS (
    SELECT 'v3' AS version, visitID AS visit_id, counterID AS counter_id, watchIDs AS watch_ids, isNewUser AS is_new_user,
           date AS visit_date, dateTime AS start_ts, dateTimeUTC AS start_ts_utc, visitDuration AS duration_sec,
           startURL AS start_url, endURL AS end_url, goalsID AS goal_ids FROM visits_v3
    UNION ALL
    SELECT 'v4' AS version, visitID AS visit_id, counterID AS counter_id, watchIDs AS watch_ids, isNewUser AS is_new_user,
           date AS visit_date, dateTime AS start_ts, dateTimeUTC AS start_ts_utc, visitDuration AS duration_sec,
           startURL AS start_url, endURL AS end_url, goalsID AS goal_ids FROM visits_v4
)
SELECT version, visit_id, counter_id, CASE WHEN json_valid(watch_ids) THEN CASE WHEN json_type(watch_ids) = 'ARRAY' THEN list_transform(json_extract_string(watch_ids, '$[*]'), lambda e: CASE WHEN regexp_full_match(e, '[0-9]+') THEN TRY_CAST(e AS BIGINT) END) END END AS watch_ids,
       CASE WHEN json_valid(watch_ids) THEN CASE WHEN json_type(watch_ids) = 'ARRAY' THEN CAST(json_array_length(watch_ids) AS INTEGER) END END AS hits_count,
       COALESCE((CASE WHEN json_valid(watch_ids) THEN CASE WHEN json_type(watch_ids) = 'ARRAY' THEN CAST(json_array_length(watch_ids) AS INTEGER) END END) = 1, false) AS is_bounce,
       CAST(is_new_user AS INTEGER) AS is_new_user, visit_date, start_ts, start_ts_utc,
       CASE WHEN regexp_full_match(duration_sec, '[+-]?[0-9]+([.][0-9]+)?') THEN CAST(duration_sec AS DOUBLE) END AS duration_sec,
       COALESCE(start_url, 'unknown') AS start_url, COALESCE(end_url, 'unknown') AS end_url,
       CASE WHEN json_valid(goal_ids) THEN CASE WHEN json_type(goal_ids) = 'ARRAY' THEN list_transform(json_extract_string(goal_ids, '$[*]'), lambda e: CASE WHEN regexp_full_match(e, '[0-9]+') THEN TRY_CAST(e AS BIGINT) END) END END AS goal_ids,
       NOT ((watch_ids IS NOT NULL AND (CASE WHEN json_valid(watch_ids) THEN CASE WHEN json_type(watch_ids) = 'ARRAY' THEN CAST(json_array_length(watch_ids) AS INTEGER) END END) IS NULL)
            OR (goal_ids IS NOT NULL AND (CASE WHEN json_valid(goal_ids) THEN CASE WHEN json_type(goal_ids) = 'ARRAY' THEN CAST(json_array_length(goal_ids) AS INTEGER) END END) IS NULL)) AS lists_ok
FROM renamed
