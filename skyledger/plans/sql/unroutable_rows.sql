SELECT 'telem_partition' AS parent_table, month_key, ts, device, ec, msg
FROM telemetry ANTI JOIN telemetry_months USING (month_key) WHERE in_live
UNION ALL
SELECT 'user_log_partition', month_key, ts, device, ec, msg
FROM comment_rows ANTI JOIN log_months USING (month_key)
