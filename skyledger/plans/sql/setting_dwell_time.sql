SELECT night, setting, setting_value, count(*) AS n_reports, sum(us)::BIGINT AS held_us
FROM (
    SELECT *, epoch_us(lead(ts, 1, ts) OVER (PARTITION BY night, setting ORDER BY ts)) - epoch_us(ts) AS us
    FROM instant_reports WHERE setting != 'dimm_fwhm_corr'
)
GROUP BY ALL
