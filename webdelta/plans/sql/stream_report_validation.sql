-- stream_report_validation: reference result in DuckDB SQL over the raw tables.
SELECT report_id, kind, COALESCE(json_valid(body), false) AS is_valid,
       CASE WHEN json_valid(body) THEN COALESCE(json_type(body, '$.analysis') = 'ARRAY', false) END AS has_analysis,
       CASE WHEN json_valid(body) THEN CAST(CASE WHEN json_type(body, '$.analysis') = 'ARRAY'
            THEN json_array_length(body, '$.analysis') ELSE 0 END AS INTEGER) END AS n_items
FROM report_log
