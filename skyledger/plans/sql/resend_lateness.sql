WITH delays AS (
    SELECT device, count(*) AS n_rows, list_sort(list(epoch_us(received_at) - epoch_us(ts))) AS sorted,
        count(*) FILTER (date_diff('month', ts, received_at) >= 1) AS n_later_month,
        count(*) FILTER (date_diff('month', ts, received_at) >= 2) AS n_expired
    FROM resent_telemetry WHERE ts IS NOT NULL GROUP BY device
)
SELECT device, n_rows, sorted[(n_rows * 50 + 99) // 100] AS median_delay_us,
    sorted[(n_rows * 95 + 99) // 100] AS p95_delay_us, sorted[-1] AS max_delay_us, n_later_month, n_expired
FROM delays
