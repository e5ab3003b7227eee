SELECT channel, month_key, count(*) AS n_stored, count(*) AS n_published,
    min(ts) AS first_ts, max(ts) AS last_ts
FROM (
    SELECT 'telem_updated' AS channel, month_key, ts
    FROM valid_telemetry SEMI JOIN telemetry_months USING (month_key) WHERE in_live
    UNION ALL
    SELECT DISTINCT 'user_log_update', month_key, ts
    FROM valid_comment_rows SEMI JOIN log_months USING (month_key)
)
GROUP BY ALL
