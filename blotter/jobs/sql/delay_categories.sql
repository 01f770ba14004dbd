SELECT d AS delay_time, CASE WHEN d = 0 THEN 'Same day' WHEN d = 1 THEN '1 day' WHEN d = 2 THEN '2 days' WHEN d BETWEEN 3 AND 7 THEN '3-7 days' WHEN d BETWEEN 8 AND 30 THEN '8-30 days' WHEN d BETWEEN 31 AND 365 THEN '1 month-1 year' WHEN d > 365 THEN 'More than 1 year' END AS delay_category, CASE WHEN d = -1 THEN 'Same day' WHEN d = 0 THEN '1 day' WHEN d = 1 THEN '2 days' WHEN d BETWEEN 2 AND 6 THEN '3-7 days' WHEN d BETWEEN 7 AND 29 THEN '8-30 days' WHEN d BETWEEN 30 AND 364 THEN '1 month-1 year' ELSE 'More than 1 year' END AS delay_category_etl FROM (SELECT DISTINCT CAST(date_diff('day', date_occ, date_rptd) AS INTEGER) AS d FROM crime_staging)
