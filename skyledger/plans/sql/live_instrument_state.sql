SELECT setting, last(setting_value ORDER BY ts, setting_value) AS setting_value,
    max(ts) AS reported_at, count(*) AS n_reports
FROM reports GROUP BY setting
