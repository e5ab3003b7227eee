SELECT min(ts_utc) AS ts_utc, obsname, observer FROM markers
WHERE month_key IN ('2024_11', '2024_12') AND coalesce(length(ec), 0) <= 20
    AND coalesce(obsname, observer) IS NOT NULL
GROUP BY ALL
UNION ALL BY NAME
SELECT ts_utc, message AS comments_changes FROM curated_log WHERE message IS NOT NULL
UNION ALL BY NAME
SELECT * EXCLUDE (ts, obsname) FROM instrument_report
WHERE list_count(list_value(*COLUMNS(* EXCLUDE (ts, ts_utc, obsname)))) > 0
