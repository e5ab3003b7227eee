SELECT ts, device, msg, ec FROM telemetry WHERE month_key = '2024_11' AND device = 'observers'
