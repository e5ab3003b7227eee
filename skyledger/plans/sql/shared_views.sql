-- Views that the other files build on. Times become zoneless UTC. "doc" is the payload with its numbers
-- quoted, so that they are read as written, and is null for an invalid payload.
WITH events AS NOT MATERIALIZED (
    SELECT *,
        strftime(ts, '%Y_%m') AS month_key,
        (ts - INTERVAL 12 HOUR)::DATE AS night,
        strftime(ts, '%Y-%m-%d %H:%M:%S') AS ts_utc,
        coalesce(NOT json_valid(msg), false) AS bad_json,
        CASE WHEN json_valid(msg) THEN
            regexp_replace(msg, '"((?:[^"\\]|\\.)*)"|(-?[0-9][-+.eE0-9]*)', '"\1\2"', 'g')
        END AS doc,
        coalesce(
            device = 'observers'
            OR device = 'holoop' AND ec = 'telem_loopgain'
            OR device = 'tcsi' AND ec = 'telem_telsee'
            OR device IN ('camsci1', 'camsci2', 'camwfs') AND ec = 'telem_stdcam'
            OR device IN ('fwsci1', 'fwsci2', 'flipacq', 'stagebs', 'fwpupil', 'fwfpm', 'fwlyot',
                          'stagescibs', 'flipwfsf') AND ec = 'telem_stage',
            false
        ) AS in_live,
        in_live OR device IS NOT DISTINCT FROM 'holoop' AS in_backfill
    FROM (
        SELECT * REPLACE (timezone('UTC', ts) AS ts, timezone('UTC', received_at) AS received_at)
        FROM (
            SELECT 'telem' AS source, * FROM telem
            UNION ALL BY NAME SELECT 'user_log' AS source, * FROM user_log
            UNION ALL BY NAME SELECT 'active_observing' AS source, * FROM active_observing
            UNION ALL BY NAME SELECT 'telem_resend' AS source, * FROM telem_resend
            UNION ALL BY NAME SELECT 'user_log_resend' AS source, * FROM user_log_resend
        )
    )
),
telemetry AS (FROM events WHERE source = 'telem'),
resent_telemetry AS (FROM events WHERE source = 'telem_resend'),
log_rows AS (SELECT *, doc ->> 'message' AS message FROM events WHERE source = 'user_log'),
comment_rows AS (FROM log_rows WHERE ec = 'user_log'),
resent_comment_rows AS (FROM events WHERE source = 'user_log_resend' AND ec = 'user_log'),
comments AS (FROM comment_rows WHERE ts IS NOT NULL AND message IS NOT NULL),
heartbeats AS (
    SELECT ts, ts_utc, night, doc ->> 'obsName' AS obsname, doc ->> 'observer' AS observer
    FROM events WHERE source = 'active_observing'
),
named_heartbeats AS (FROM heartbeats WHERE ts IS NOT NULL AND coalesce(obsname, observer) IS NOT NULL),
partitions AS (SELECT *, strftime(month_start, '%Y_%m') AS month_key FROM partition_catalog),
telemetry_months AS (SELECT month_key FROM partitions WHERE parent_table = 'telem_partition'),
log_months AS (SELECT month_key FROM partitions WHERE parent_table = 'user_log_partition'),

valid_telemetry AS (FROM telemetry WHERE NOT bad_json AND coalesce(length(ec), 0) <= 20),
valid_comment_rows AS (FROM comment_rows WHERE NOT bad_json AND coalesce(length(device), 0) <= 50),
curated_telemetry AS (FROM valid_telemetry WHERE in_backfill AND month_key IN ('2024_11', '2024_12')),
curated_log AS (
    FROM valid_comment_rows WHERE month_key IN ('2024_11', '2024_12')
    QUALIFY row_number() OVER (PARTITION BY ts ORDER BY msg NULLS LAST, device NULLS LAST) = 1
),

-- Where each of the 23 settings is reported: device, required event code, and one or two payload paths.
setting_fields(setting, device, ec, path, second_path) AS (
    VALUES ('holoop_state', 'holoop', NULL, '$.state', NULL),
        ('dimm_fwhm_corr', 'tcsi', 'telem_telsee', '$.dimm_fwhm_corr', NULL),
        ('camwfs_exptime', 'camwfs', 'telem_stdcam', '$.exptime', NULL),
        ('camwfs_gain', 'camwfs', 'telem_stdcam', '$.emGain', NULL)
    UNION ALL
    SELECT camera || '_' || suffix, camera, 'telem_stdcam', path, second_path
    FROM (
        SELECT unnest(['camsci1', 'camsci2']) AS camera, *
        FROM (
            VALUES ('exptime', '$.exptime', NULL), ('emgain', '$.emGain', NULL),
                ('read_out_speed', '$.adcSpeed', NULL), ('shutter_state', '$.shutter.state', NULL),
                ('roi', '$.roi.h', '$.roi.w')
        ) fields(suffix, path, second_path)
    )
    UNION ALL
    SELECT stage, stage, NULL, '$.presetName', NULL
    FROM unnest(['fwsci1', 'fwsci2', 'flipacq', 'stagebs', 'fwpupil', 'fwfpm', 'fwlyot', 'stagescibs',
                 'flipwfsf']) stages(stage)
),
numbered_telemetry AS MATERIALIZED (SELECT row_number() OVER () AS row_id, * FROM telemetry),
setting_values AS (
    SELECT row_id, ts, night, setting,
        f.ec IS NULL OR f.ec IS NOT DISTINCT FROM t.ec AS right_code,
        if(second_path IS NULL, doc ->> path, (doc ->> path) || 'x' || (doc ->> second_path)) AS setting_value
    FROM numbered_telemetry t JOIN setting_fields f USING (device)
    WHERE setting_value IS NOT NULL
),
reports AS (FROM setting_values WHERE right_code AND ts IS NOT NULL),
instant_reports AS (SELECT setting, night, ts, max(setting_value) AS setting_value FROM reports GROUP BY ALL),

-- A column per setting. In "log" rows, the first science camera may report under any event code.
widened AS (
    FROM (
        SELECT 'report' AS layout, row_id, setting, setting_value FROM setting_values WHERE right_code
        UNION ALL
        SELECT 'log', row_id, setting, setting_value FROM setting_values
        WHERE right_code OR starts_with(setting, 'camsci1')
    ) PIVOT (max(setting_value) FOR setting IN (
        holoop_state, dimm_fwhm_corr,
        fwsci1, camsci1_exptime, camsci1_emgain, camsci1_read_out_speed, camsci1_shutter_state, camsci1_roi,
        fwsci2, camsci2_exptime, camsci2_emgain, camsci2_read_out_speed, camsci2_shutter_state, camsci2_roi,
        camwfs_exptime, camwfs_gain, flipacq, stagebs, fwpupil, fwfpm, fwlyot, stagescibs, flipwfsf
    ))
),
report_settings AS (SELECT * EXCLUDE (layout) FROM widened WHERE layout = 'report'),
log_settings AS (SELECT * EXCLUDE (layout) FROM widened WHERE layout = 'log'),
instrument_report AS (
    SELECT ts, ts_utc, if(device = 'observers', doc ->> 'obsName', NULL) AS obsname, s.* EXCLUDE (row_id)
    FROM numbered_telemetry LEFT JOIN report_settings s USING (row_id)
    WHERE in_backfill AND month_key IN ('2024_11', '2024_12') AND NOT bad_json AND coalesce(length(ec), 0) <= 20
),
filled_state AS (
    SELECT ts, last_value(COLUMNS(* EXCLUDE (ts)) IGNORE NULLS) OVER (ORDER BY ts)
    FROM (
        SELECT ts, max(COLUMNS(s.* EXCLUDE (row_id)))
        FROM numbered_telemetry t JOIN report_settings s ON t.row_id = s.row_id
        WHERE ts IS NOT NULL GROUP BY ts
    )
),

status_rows AS (
    SELECT *, doc ->> 'observing' AS observing, doc ->> 'obsName' AS obsname, doc ->> 'observer' AS observer
    FROM telemetry WHERE device = 'observers' AND ts IS NOT NULL
),
markers AS (FROM status_rows WHERE observing = 'true'),
statuses AS (
    SELECT ts, month_key, observing, obsname, observer FROM status_rows WHERE observing IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ts ORDER BY msg DESC) = 1
),
status_periods AS (
    SELECT ts AS observing_start, lead(ts) OVER (ORDER BY ts) AS observing_end
    FROM status_rows GROUP BY ts QUALIFY bool_or(observing = 'true')
),
readings AS (
    SELECT ts, night, month_key, try_cast(doc ->> 'dimm_fwhm_corr' AS DOUBLE) AS seeing
    FROM telemetry
    WHERE device = 'tcsi' AND ec = 'telem_telsee' AND ts IS NOT NULL AND seeing > 0 AND isfinite(seeing)
        AND (doc ->> 'dimm_fwhm_corr') SIMILAR TO '(0|[1-9][0-9]*)(\.[0-9]+)?([eE][-+]?[0-9]+)?'
),
overdue_activity AS (
    SELECT DISTINCT pid, query, timezone('UTC', query_start) AS query_start,
        timezone('UTC', sampled_at) AS sampled_at
    FROM db_activity a
    WHERE epoch_us(a.sampled_at) - epoch_us(a.query_start) > 60000000
        AND pid != monitor_pid AND state != 'idle' AND query != '<insufficient privilege>'
)
