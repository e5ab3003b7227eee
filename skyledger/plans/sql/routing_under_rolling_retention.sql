WITH deliveries AS (
    SELECT date_trunc('month', received_at) AS received, date_trunc('month', ts) AS belongs,
        coalesce(abs(date_diff('month', belongs, received)) <= 1, false) AS is_stored
    FROM resent_telemetry WHERE in_live
),
months AS (
    SELECT received, count(*) FILTER (is_stored) AS n_stored, count(*) FILTER (NOT is_stored) AS n_skipped,
        (
            SELECT count(*) FROM deliveries earlier
            WHERE earlier.is_stored AND earlier.received <= d.received
                AND earlier.belongs >= d.received - INTERVAL 1 MONTH
        ) AS n_held
    FROM deliveries d GROUP BY received
)
SELECT strftime(received, '%Y_%m') AS received_month,
    lag(n_held, 1, 0) OVER (ORDER BY received) + n_stored - n_held AS n_dropped,
    n_stored, n_skipped, n_held
FROM months
