SELECT device, ec, count(*) AS n_rows, sum(coalesce(strlen(msg), 0))::BIGINT AS msg_bytes, in_backfill, in_live
FROM telemetry GROUP BY ALL
