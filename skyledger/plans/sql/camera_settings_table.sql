WITH typed AS (
    SELECT ts, device,
        [
            if(text SIMILAR TO '-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][-+]?[0-9]+)?'
                AND isfinite(try_cast(text AS DOUBLE)), try_cast(text AS DOUBLE), NULL)
            FOR text IN json_extract_string(doc, ['$.exptime', '$.emGain', '$.adcSpeed'])
        ] AS decimals,
        [
            if(text SIMILAR TO '-?[0-9]{1,9}', try_cast(text AS INT), NULL)
            FOR text IN json_extract_string(doc, ['$.shutter.state', '$.roi.h', '$.roi.w'])
        ] AS integers
    FROM telemetry WHERE device IN ('camsci1', 'camsci2', 'camwfs') AND ec = 'telem_stdcam' AND ts IS NOT NULL
)
SELECT ts, device, decimals[1] AS exptime, decimals[2] AS em_gain, decimals[3] AS adc_speed,
    integers[1] AS shutter_state, integers[2] AS roi_h, integers[3] AS roi_w
FROM typed
