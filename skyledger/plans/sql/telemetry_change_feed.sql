SELECT 'telem_updated' AS channel, ts,
    printf(
        '{"ts":"%s+00:00","device":%s,"msg":%s,"ec":%s}',
        replace(ts::VARCHAR, ' ', 'T'), to_json(device), coalesce(msg, 'null'), coalesce(to_json(ec), 'null')
    ) AS payload
FROM curated_telemetry
