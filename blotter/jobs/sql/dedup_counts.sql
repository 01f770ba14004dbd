SELECT a AS rows_before, b AS rows_after, a - b AS duplicates, 30 AS columns_before, 28 AS columns_after
FROM (SELECT (SELECT count(*) FROM crime_staging) AS a, (SELECT count(*) FROM (SELECT DISTINCT dr_no, date_rptd, date_occ, time_occ, area, area_name, rpt_dist_no, part_1_2, crm_cd, crm_cd_desc, mocodes, vict_age, vict_sex, vict_descent, premis_cd, premis_desc, status, status_desc, crm_cd_1, crm_cd_2, crm_cd_3, crm_cd_4, lat, lon, weapon_used_cd, weapon_desc, cross_street, location FROM crime_staging)) AS b)
