SELECT CASE grouping_id(month_period, area, crm_cd) WHEN 0 THEN 'detail' WHEN 1 THEN 'area' ELSE 'city' END AS level,
  area, crm_cd, month_period, count(*) AS n
FROM (SELECT area, crm_cd, CAST(date_trunc('month', date_occ) AS DATE) AS month_period FROM (SELECT DISTINCT dr_no, date_rptd, date_occ, time_occ, area, area_name, rpt_dist_no, part_1_2, crm_cd, crm_cd_desc, mocodes, vict_age, vict_sex, vict_descent, premis_cd, premis_desc, status, status_desc, crm_cd_1, crm_cd_2, crm_cd_3, crm_cd_4, lat, lon, weapon_used_cd, weapon_desc, cross_street, location FROM crime_staging))
GROUP BY GROUPING SETS ((month_period, area, crm_cd), (month_period, area), (month_period))
