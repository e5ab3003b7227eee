SELECT setting, date_trunc('hour', ts) AS hour_start,
    count(*) AS n_reports, count(DISTINCT setting_value) AS n_values,
    first(setting_value ORDER BY ts, setting_value DESC) AS opening_value,
    last(setting_value ORDER BY ts, setting_value) AS closing_value
FROM reports GROUP BY ALL
