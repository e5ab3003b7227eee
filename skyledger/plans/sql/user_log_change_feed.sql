SELECT 'user_log_update' AS channel, ts,
    printf(
        '{"ts":"%s+00:00","device":%s,"ec":%s,"msg":%s}',
        replace(ts::VARCHAR, ' ', 'T'), coalesce(to_json(device), 'null'), to_json(ec), coalesce(msg, 'null')
    ) AS payload
FROM curated_log
