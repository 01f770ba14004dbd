SELECT area, report_month, count(*) AS n, avg(d) AS mean_delay, quantile_cont(d, 0.5) AS median_delay,
  CAST(100 AS DOUBLE) * count(*) FILTER (WHERE d > 30) / count(*) AS late_percent
FROM (SELECT area, CAST(date_trunc('month', date_rptd) AS DATE) AS report_month, CAST(date_diff('day', date_occ, date_rptd) AS INTEGER) AS d FROM (SELECT DISTINCT dr_no, date_rptd, date_occ, time_occ, area, area_name, rpt_dist_no, part_1_2, crm_cd, crm_cd_desc, mocodes, vict_age, vict_sex, vict_descent, premis_cd, premis_desc, status, status_desc, crm_cd_1, crm_cd_2, crm_cd_3, crm_cd_4, lat, lon, weapon_used_cd, weapon_desc, cross_street, location FROM crime_staging))
WHERE area IS NOT NULL AND d >= 0 GROUP BY 1, 2
