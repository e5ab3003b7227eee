SELECT c.ts, message, observing, obsname, observer, setting_value AS holoop_state
FROM comments c
ASOF LEFT JOIN statuses s ON c.ts >= s.ts
ASOF LEFT JOIN (FROM instant_reports WHERE setting = 'holoop_state') l ON c.ts >= l.ts
