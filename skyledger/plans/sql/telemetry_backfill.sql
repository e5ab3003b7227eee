SELECT ts, device, msg, ec, month_key FROM curated_telemetry
