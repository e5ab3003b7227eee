SELECT ts, device, msg, ec FROM telemetry WHERE ts BETWEEN TIMESTAMP '2024-11-18' AND TIMESTAMP '2024-11-20'
