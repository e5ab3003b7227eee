SELECT ts, device, msg, ec, month_key
FROM valid_telemetry SEMI JOIN telemetry_months USING (month_key)
WHERE in_live
