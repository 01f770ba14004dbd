SELECT CASE WHEN vict_age IS NULL OR vict_age < 1 THEN 'Unknown' WHEN vict_age <= 12 THEN 'Child' WHEN vict_age <= 17 THEN 'Teenager' WHEN vict_age <= 64 THEN 'Adult' ELSE 'Old' END AS age_group, count(*) AS n FROM (SELECT DISTINCT dr_no, date_rptd, date_occ, time_occ, area, area_name, rpt_dist_no, part_1_2, crm_cd, crm_cd_desc, mocodes, vict_age, vict_sex, vict_descent, premis_cd, premis_desc, status, status_desc, crm_cd_1, crm_cd_2, crm_cd_3, crm_cd_4, lat, lon, weapon_used_cd, weapon_desc, cross_street, location FROM crime_staging) GROUP BY 1
