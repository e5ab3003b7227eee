SELECT batch_id, ts, count(*) AS n_rows,
    ts IS NULL AS null_key,
    ts IS NOT NULL AND n_rows > 1 AS repeated,
    count(is_stored) > 0 AS already_stored
FROM resent_comment_rows LEFT JOIN (SELECT DISTINCT ts, true AS is_stored FROM comment_rows) USING (ts)
GROUP BY batch_id, ts
HAVING null_key OR repeated OR already_stored
