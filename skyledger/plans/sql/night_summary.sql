SELECT night,
    count(*) FILTER (source = 'telem') AS n_telemetry,
    count(DISTINCT device) FILTER (source = 'telem') AS n_devices,
    count(DISTINCT doc ->> 'obsName') FILTER (source = 'active_observing') AS n_obsnames,
    count(DISTINCT doc ->> 'observer') FILTER (source = 'active_observing') AS n_observers,
    count(doc ->> 'message') FILTER (source = 'user_log' AND ec = 'user_log') AS n_comments,
    (SELECT median(seeing) FROM readings WHERE readings.night = events.night) AS median_seeing
FROM events WHERE source IN ('telem', 'user_log', 'active_observing') AND ts IS NOT NULL
GROUP BY night
