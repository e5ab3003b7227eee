WITH numbered AS (
    SELECT *, lead(ts) OVER (ORDER BY ts) AS next_ts,
        row_number() OVER (ORDER BY ts)
            - row_number() OVER (PARTITION BY observing, obsname, observer ORDER BY ts) AS island
    FROM statuses
),
sessions AS (
    SELECT min(ts) AS session_start, obsname, observer, coalesce(last(next_ts ORDER BY ts), 'infinity') AS session_end
    FROM numbered WHERE observing = 'true' GROUP BY obsname, observer, island
),
changes AS (
    SELECT setting, ts, lag(setting_value) OVER (PARTITION BY setting ORDER BY ts) AS old_value, setting_value
    FROM instant_reports WHERE setting != 'dimm_fwhm_corr'
    QUALIFY old_value IS DISTINCT FROM setting_value
)
SELECT session_start, obsname, observer, ts, 'change' AS kind, setting, old_value, setting_value AS entry_text
FROM sessions JOIN changes ON session_start < ts AND ts < session_end
UNION ALL
SELECT session_start, obsname, observer, session_start, 'setup', setting, NULL, arg_max(setting_value, ts)
FROM sessions JOIN changes ON ts <= session_start GROUP BY session_start, obsname, observer, setting
UNION ALL
SELECT session_start, obsname, observer, ts, 'comment', NULL, NULL, message
FROM sessions JOIN comments ON session_start <= ts AND ts < session_end
