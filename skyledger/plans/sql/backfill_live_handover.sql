SELECT month_key, device,
    count(*) FILTER (in_live AND ts >= TIMESTAMP '2024-11-18') AS n_before,
    count(*) - n_before AS n_added,
    count(*) AS n_after
FROM curated_telemetry GROUP BY month_key, device
