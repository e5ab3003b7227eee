WITH batches AS (
    SELECT batch_id,
        count(*) FILTER (in_backfill) AS n_selected,
        count(*) FILTER (
            in_backfill
            AND (ts IS NULL OR month_key NOT IN (FROM telemetry_months) OR length(ec) > 20 OR bad_json)
        ) AS n_bad
    FROM resent_telemetry GROUP BY batch_id
)
SELECT batch_id, if(n_bad > 0, 'refused', 'loaded') AS outcome, n_selected, n_bad,
    if(n_bad > 0, 0, n_selected) AS n_stored
FROM batches
