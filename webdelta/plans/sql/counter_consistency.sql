-- counter_consistency: reference result in DuckDB SQL over the raw tables.
WITH listed AS (
    SELECT DISTINCT version, counter_id, watch_id
    FROM (SELECT version, counter_id, UNNEST(CASE WHEN json_valid(watch_ids) THEN CASE WHEN json_type(watch_ids) = 'ARRAY' THEN list_transform(json_extract_string(watch_ids, '$[*]'), lambda e: CASE WHEN regexp_full_match(e, '[0-9]+') THEN TRY_CAST(e AS BIGINT) END) END END) AS watch_id FROM visit_log)
    WHERE watch_id IS NOT NULL
),
exported AS (SELECT DISTINCT version, watch_id FROM hit_log),
versions AS (SELECT version FROM visit_log UNION SELECT version FROM hit_log)
SELECT version, counter_id,
       (SELECT COUNT(DISTINCT visit_id) FROM visit_log v WHERE v.version = g.version AND v.counter_id = g.counter_id) AS visits,
       (SELECT COUNT(*) FROM listed l WHERE l.version = g.version AND l.counter_id = g.counter_id) AS listed_hits,
       (SELECT COUNT(*) FROM listed l JOIN exported e USING (version, watch_id)
        WHERE l.version = g.version AND l.counter_id = g.counter_id) AS exported_hits
FROM (SELECT version, counter_id FROM versions, (SELECT DISTINCT counter_id FROM visit_log)) g
UNION ALL
SELECT version, NULL, 0, 0,
       (SELECT COUNT(*) FROM (SELECT version, watch_id FROM exported EXCEPT SELECT version, watch_id FROM listed) u
        WHERE u.version = versions.version)
FROM versions
