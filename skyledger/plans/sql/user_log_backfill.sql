SELECT ts, device, ec, msg, month_key FROM curated_log
