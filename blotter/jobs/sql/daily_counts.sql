SELECT date_occ AS date_occurred, count(*) AS crime_count, CAST(month(date_occ) AS INTEGER) AS month, CAST(year(date_occ) AS INTEGER) AS year
FROM (SELECT DISTINCT dr_no, date_rptd, date_occ, time_occ, area, area_name, rpt_dist_no, part_1_2, crm_cd, crm_cd_desc, mocodes, vict_age, vict_sex, vict_descent, premis_cd, premis_desc, status, status_desc, crm_cd_1, crm_cd_2, crm_cd_3, crm_cd_4, lat, lon, weapon_used_cd, weapon_desc, cross_street, location FROM crime_staging) WHERE date_occ IS NOT NULL GROUP BY 1
