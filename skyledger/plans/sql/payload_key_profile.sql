WITH objects AS (FROM numbered_telemetry WHERE json_type(doc) = 'OBJECT'),
outer_keys AS (
    SELECT row_id, member.key, member.type, member.value
    FROM objects JOIN LATERAL json_each(if(bad_json, '{}', msg)) member ON true
),
all_keys AS (
    SELECT row_id, key, type FROM outer_keys
    UNION ALL
    SELECT row_id, parent.key || '.' || member.key, member.type
    FROM outer_keys parent JOIN LATERAL json_each(parent.value) member ON parent.type = 'OBJECT'
)
SELECT device, ec, key AS key_path,
    CASE WHEN type = 'VARCHAR' THEN 'string' WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(type) END AS json_type,
    count(DISTINCT row_id) AS n_rows, min(ts) AS first_ts, max(ts) AS last_ts
FROM all_keys JOIN objects USING (row_id)
GROUP BY ALL
