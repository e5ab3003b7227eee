WITH periods AS (
    SELECT ts AS opens, lead(ts) OVER (ORDER BY ts) AS closes
    FROM markers WHERE month_key = '2024_11' AND coalesce(length(ec), 0) <= 20
),
reported AS (FROM instrument_report WHERE ts BETWEEN TIMESTAMP '2024-11-20' AND TIMESTAMP '2024-12-11'),
in_range AS (
    FROM (
        SELECT ts, ts_utc, obsname, observer FROM heartbeats
        UNION ALL BY NAME SELECT ts, ts_utc, message AS comments_changes FROM curated_log
        UNION ALL BY NAME SELECT * EXCLUDE (obsname) FROM reported
    )
    SELECT * EXCLUDE (ts)
    WHERE ts BETWEEN TIMESTAMP '2024-11-20' AND TIMESTAMP '2024-12-11'
),
clean_log AS (
    SELECT min(ts_utc) AS ts_utc, obsname, observer FROM in_range
    WHERE coalesce(obsname, observer) IS NOT NULL GROUP BY ALL
    UNION ALL BY NAME
    FROM in_range WHERE list_count(list_value(*COLUMNS(* EXCLUDE (ts_utc, obsname, observer)))) > 0
)
SELECT 'combined_log_clean' AS report, * FROM clean_log
UNION ALL BY NAME
SELECT 'telemetry_report' AS report, * EXCLUDE (ts) FROM reported
UNION ALL BY NAME
SELECT 'observing_report' AS report, r.* EXCLUDE (ts) FROM reported r JOIN periods ON opens <= ts AND ts <= closes
