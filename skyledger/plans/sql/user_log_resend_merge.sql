SELECT ts, device, ec, msg, batch_id FROM events
WHERE source IN ('user_log', 'user_log_resend') AND ec = 'user_log' AND ts IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY ts ORDER BY received_at NULLS FIRST, batch_id, msg NULLS LAST, device NULLS LAST
) = 1
