SELECT ts, device, msg, ec, ts IS NULL AS no_ts, coalesce(length(device), 0) > 50 AS long_device,
    coalesce(length(ec), 0) > 20 AS long_ec, bad_json
FROM telemetry WHERE no_ts OR long_device OR long_ec OR bad_json
