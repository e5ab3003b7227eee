WITH in_range AS (
    FROM (
        SELECT ts, ts_utc, obsname, observer FROM heartbeats
        UNION ALL BY NAME SELECT ts, ts_utc, message AS comments_changes FROM curated_log
        UNION ALL BY NAME SELECT * EXCLUDE (obsname) FROM instrument_report
    )
    SELECT * EXCLUDE (ts)
    WHERE ts BETWEEN TIMESTAMP '2024-11-18' AND TIMESTAMP '2024-11-20'
)
SELECT min(ts_utc) AS ts_utc, obsname, observer FROM in_range
WHERE coalesce(obsname, observer) IS NOT NULL GROUP BY ALL
UNION ALL BY NAME
FROM in_range WHERE comments_changes IS NOT NULL
UNION ALL BY NAME
SELECT * REPLACE (comments_changes AS obsname, obsname AS observer, observer AS comments_changes) FROM in_range
