SELECT c.ts, message, if(r.ts >= c.ts - INTERVAL 10 MINUTE, r.ts, NULL) AS reading_ts,
    if(reading_ts IS NULL, NULL, r.seeing) AS seeing
FROM comments c ASOF LEFT JOIN (SELECT ts, max(seeing) AS seeing FROM readings GROUP BY ts) r ON c.ts >= r.ts
