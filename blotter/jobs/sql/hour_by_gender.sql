SELECT hour, victim_gender, count(*) AS n FROM (SELECT CASE WHEN (coalesce(regexp_matches(time_occ, '^[0-9]{1,4}$'), false) AND try_cast(substr(lpad(time_occ, 4, '0'), 1, 2) AS INTEGER) <= 23 AND try_cast(substr(lpad(time_occ, 4, '0'), 3, 2) AS INTEGER) <= 59) THEN try_cast(substr(lpad(time_occ, 4, '0'), 1, 2) AS INTEGER) END AS hour, CASE WHEN vict_sex IS NULL THEN 'Data Missing' WHEN vict_sex = 'M' THEN 'Male' WHEN vict_sex = 'F' THEN 'Female' WHEN vict_sex IN ('X', 'H', '-') THEN 'Unknown' ELSE vict_sex END AS victim_gender FROM (SELECT DISTINCT dr_no, date_rptd, date_occ, time_occ, area, area_name, rpt_dist_no, part_1_2, crm_cd, crm_cd_desc, mocodes, vict_age, vict_sex, vict_descent, premis_cd, premis_desc, status, status_desc, crm_cd_1, crm_cd_2, crm_cd_3, crm_cd_4, lat, lon, weapon_used_cd, weapon_desc, cross_street, location FROM crime_staging))
WHERE hour IS NOT NULL AND victim_gender IN ('Male', 'Female') GROUP BY 1, 2
