SELECT CASE WHEN vict_sex IS NULL THEN 'Data Missing' WHEN vict_sex = 'M' THEN 'Male' WHEN vict_sex = 'F' THEN 'Female' WHEN vict_sex IN ('X', 'H', '-') THEN 'Unknown' ELSE vict_sex END AS victim_gender, CAST(least(floor(vict_age / 5) * 5, 90) AS INTEGER) AS bin_start, count(*) AS n
FROM (SELECT DISTINCT dr_no, date_rptd, date_occ, time_occ, area, area_name, rpt_dist_no, part_1_2, crm_cd, crm_cd_desc, mocodes, vict_age, vict_sex, vict_descent, premis_cd, premis_desc, status, status_desc, crm_cd_1, crm_cd_2, crm_cd_3, crm_cd_4, lat, lon, weapon_used_cd, weapon_desc, cross_street, location FROM crime_staging) WHERE vict_age <= 95 AND vict_age >= 0 AND vict_age <> 0 GROUP BY 1, 2
