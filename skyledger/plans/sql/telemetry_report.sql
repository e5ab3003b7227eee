SELECT * EXCLUDE (ts) FROM instrument_report ORDER BY ts
