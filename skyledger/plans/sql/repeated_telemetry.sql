SELECT device, ec, ts, count(*) AS n_rows, count(DISTINCT [msg]) AS n_payloads, n_payloads > 1 AS conflicting
FROM telemetry WHERE ts IS NOT NULL GROUP BY device, ec, ts HAVING n_rows > 1
