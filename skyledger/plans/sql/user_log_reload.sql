SELECT ts, device, ec, msg FROM curated_log WHERE ts BETWEEN TIMESTAMP '2024-11-18' AND TIMESTAMP '2024-11-20'
