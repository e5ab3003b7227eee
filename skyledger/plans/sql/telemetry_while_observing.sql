SELECT ts, device, msg, ec, observing_start
FROM telemetry JOIN status_periods ON ts >= observing_start AND ts < coalesce(observing_end, 'infinity')
