WITH executions AS (
    SELECT pid, epoch_us(max(sampled_at)) - epoch_us(query_start) AS age_us,
        translate(query, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS lowered
    FROM overdue_activity GROUP BY pid, query_start, query
)
SELECT trim(regexp_replace(regexp_replace(lowered, '[0-9]+', '?', 'g'), '[ \t\r\n]+', ' ', 'g'), ' ') AS shape,
    count(*) AS n_executions, count(DISTINCT pid) AS n_sessions,
    sum(age_us)::BIGINT AS total_age_us, max(age_us) AS max_age_us
FROM executions GROUP BY shape
