SELECT ts, device, ec, msg FROM comment_rows
WHERE ts > TIMESTAMP '2025-01-15'
ORDER BY ts DESC, msg NULLS LAST, device NULLS LAST
LIMIT 20
