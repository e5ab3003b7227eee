SELECT DISTINCT schemaname, relname, timezone('UTC', sampled_at) AS sampled_at,
    seq_scan, seq_tup_read, idx_scan, seq_tup_read // seq_scan AS avg
FROM table_stats WHERE seq_scan > 0
ORDER BY seq_tup_read DESC
