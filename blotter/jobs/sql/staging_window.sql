SELECT crime_staging.* FROM crime_staging, (SELECT max(ds) AS ds FROM run_log WHERE state = 'success' AND ds <= (SELECT max(date_rptd) FROM crime_staging)) r
WHERE date_rptd BETWEEN CAST(r.ds - INTERVAL 1 MONTH AS DATE) AND r.ds
