-- grade_metrics_report: reference result in DuckDB SQL over the raw tables.
WITH chk AS (
    SELECT report_id, body FROM report_log
    WHERE kind = 'metrics' AND json_valid(body) AND json_type(body, '$.analysis') = 'ARRAY'
),
arr AS (SELECT report_id, CAST(json_extract(body, '$.analysis') AS JSON[]) AS a FROM chk),
el AS (
    SELECT report_id, CAST(i AS INTEGER) AS item_no, a[i] AS e
    FROM arr, LATERAL (SELECT UNNEST(range(1, len(a) + 1)) AS i)
),
items AS (
    SELECT report_id, item_no,
           CASE WHEN json_type(e, '$.metric') = 'VARCHAR' THEN json_extract_string(e, '$.metric') END AS metric, CASE WHEN json_type(e, '$.unit') = 'VARCHAR' THEN json_extract_string(e, '$.unit') END AS unit,
           CASE WHEN json_type(e, '$.version_a') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN CAST(json_extract_string(e, '$.version_a') AS DOUBLE) WHEN json_type(e, '$.version_a') = 'VARCHAR' AND regexp_full_match(json_extract_string(e, '$.version_a'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(json_extract_string(e, '$.version_a') AS DOUBLE) END AS version_a, CASE WHEN json_type(e, '$.version_b') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN CAST(json_extract_string(e, '$.version_b') AS DOUBLE) WHEN json_type(e, '$.version_b') = 'VARCHAR' AND regexp_full_match(json_extract_string(e, '$.version_b'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(json_extract_string(e, '$.version_b') AS DOUBLE) END AS version_b, CASE WHEN json_type(e, '$.relative_change') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN CAST(json_extract_string(e, '$.relative_change') AS DOUBLE) WHEN json_type(e, '$.relative_change') = 'VARCHAR' AND regexp_full_match(json_extract_string(e, '$.relative_change'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(json_extract_string(e, '$.relative_change') AS DOUBLE) END AS relative_change,
           CASE WHEN json_type(e, '$.insight') = 'VARCHAR' THEN json_extract_string(e, '$.insight') END AS insight, CASE WHEN json_type(e, '$.solution') = 'VARCHAR' THEN json_extract_string(e, '$.solution') END AS solution
    FROM el WHERE json_type(e) = 'OBJECT'
),
graded AS (
    SELECT report_id, item_no, metric, array_to_string(list_transform(string_split(replace(metric, '_', ' '), ' '), lambda w: upper(w[1]) || lower(w[2:])), ' ') AS label, version_a, version_b,
           CASE WHEN version_a IS NOT NULL AND version_b IS NOT NULL AND version_a <> 0
                THEN abs(100 - (version_b * 100) / version_a) END AS abs_change,
           CASE WHEN version_a IS NULL OR version_b IS NULL THEN NULL
                WHEN version_b > version_a THEN '+' ELSE '-' END AS sign
    FROM items
)
SELECT report_id, item_no, metric, label, version_a, version_b, abs_change, sign,
       CASE WHEN abs_change > 70 THEN 'critical' WHEN abs_change >= 30 THEN 'serious' WHEN abs_change < 30 THEN 'minor' END AS severity
FROM graded
