SELECT device, ec, ts, msg FROM events
WHERE source IN ('telem', 'telem_resend') AND ts IS NOT NULL AND device IS NOT NULL AND ec IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY device, ec ORDER BY ts DESC, msg DESC NULLS LAST) = 1
