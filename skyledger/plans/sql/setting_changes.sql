SELECT setting, ts, lag(setting_value) OVER (PARTITION BY setting ORDER BY ts) AS old_value,
    setting_value AS new_value
FROM instant_reports WHERE setting != 'dimm_fwhm_corr'
QUALIFY old_value IS DISTINCT FROM new_value
