SELECT r.ds, CAST(date_trunc('month', date_occ) AS DATE) AS month_period, count(*) AS known
FROM (SELECT DISTINCT ds FROM run_log WHERE state = 'success') r JOIN (SELECT DISTINCT dr_no, date_rptd, date_occ, time_occ, area, area_name, rpt_dist_no, part_1_2, crm_cd, crm_cd_desc, mocodes, vict_age, vict_sex, vict_descent, premis_cd, premis_desc, status, status_desc, crm_cd_1, crm_cd_2, crm_cd_3, crm_cd_4, lat, lon, weapon_used_cd, weapon_desc, cross_street, location FROM crime_staging) i ON i.date_rptd <= r.ds
WHERE i.date_occ IS NOT NULL GROUP BY 1, 2
