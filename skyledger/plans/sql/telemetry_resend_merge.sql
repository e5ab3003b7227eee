SELECT ts, device, msg, ec, coalesce(max(n) FILTER (batch_id IS NULL), 0) AS n_before, max(n) AS n_after
FROM (
    SELECT batch_id, ts, device, msg, ec, count(*) AS n FROM events
    WHERE source IN ('telem', 'telem_resend') GROUP BY ALL
)
GROUP BY ts, device, msg, ec
HAVING n_after > n_before
