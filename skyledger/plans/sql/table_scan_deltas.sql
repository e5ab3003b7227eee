WITH snapshots AS (
    SELECT DISTINCT schemaname, relname, timezone('UTC', sampled_at) AS sampled_at, seq_scan, seq_tup_read
    FROM table_stats
)
SELECT b.schemaname, b.relname, b.sampled_at, a.sampled_at AS previous_at,
    b.seq_scan < a.seq_scan OR b.seq_tup_read < a.seq_tup_read AS was_reset,
    b.seq_scan - if(was_reset, 0, a.seq_scan) AS new_scans,
    b.seq_tup_read - if(was_reset, 0, a.seq_tup_read) AS new_rows_read,
    new_rows_read // nullif(new_scans, 0) AS rows_per_scan
FROM snapshots b ASOF JOIN snapshots a
    ON a.schemaname = b.schemaname AND a.relname = b.relname AND b.sampled_at > a.sampled_at
