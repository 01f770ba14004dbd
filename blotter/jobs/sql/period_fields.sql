SELECT date_occ, CAST(date_trunc('week', date_occ) AS DATE) AS week_period, CAST(date_trunc('month', date_occ) AS DATE) AS month_period,
  CAST(year(date_occ) AS INTEGER) AS year, CAST(month(date_occ) AS INTEGER) AS month, strftime(date_occ, '%b-%Y') AS month_label
FROM (SELECT DISTINCT date_occ FROM crime_staging WHERE date_occ IS NOT NULL)
