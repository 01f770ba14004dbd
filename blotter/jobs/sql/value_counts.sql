SELECT 'area_name' AS column_name, area_name AS value, count(*) AS n FROM (SELECT DISTINCT dr_no, date_rptd, date_occ, time_occ, area, area_name, rpt_dist_no, part_1_2, crm_cd, crm_cd_desc, mocodes, vict_age, vict_sex, vict_descent, premis_cd, premis_desc, status, status_desc, crm_cd_1, crm_cd_2, crm_cd_3, crm_cd_4, lat, lon, weapon_used_cd, weapon_desc, cross_street, location FROM crime_staging) GROUP BY 2
UNION ALL
SELECT 'crm_cd_desc' AS column_name, crm_cd_desc AS value, count(*) AS n FROM (SELECT DISTINCT dr_no, date_rptd, date_occ, time_occ, area, area_name, rpt_dist_no, part_1_2, crm_cd, crm_cd_desc, mocodes, vict_age, vict_sex, vict_descent, premis_cd, premis_desc, status, status_desc, crm_cd_1, crm_cd_2, crm_cd_3, crm_cd_4, lat, lon, weapon_used_cd, weapon_desc, cross_street, location FROM crime_staging) GROUP BY 2
UNION ALL
SELECT 'vict_sex' AS column_name, vict_sex AS value, count(*) AS n FROM (SELECT DISTINCT dr_no, date_rptd, date_occ, time_occ, area, area_name, rpt_dist_no, part_1_2, crm_cd, crm_cd_desc, mocodes, vict_age, vict_sex, vict_descent, premis_cd, premis_desc, status, status_desc, crm_cd_1, crm_cd_2, crm_cd_3, crm_cd_4, lat, lon, weapon_used_cd, weapon_desc, cross_street, location FROM crime_staging) GROUP BY 2
UNION ALL
SELECT 'vict_descent' AS column_name, vict_descent AS value, count(*) AS n FROM (SELECT DISTINCT dr_no, date_rptd, date_occ, time_occ, area, area_name, rpt_dist_no, part_1_2, crm_cd, crm_cd_desc, mocodes, vict_age, vict_sex, vict_descent, premis_cd, premis_desc, status, status_desc, crm_cd_1, crm_cd_2, crm_cd_3, crm_cd_4, lat, lon, weapon_used_cd, weapon_desc, cross_street, location FROM crime_staging) GROUP BY 2
UNION ALL
SELECT 'premis_desc' AS column_name, premis_desc AS value, count(*) AS n FROM (SELECT DISTINCT dr_no, date_rptd, date_occ, time_occ, area, area_name, rpt_dist_no, part_1_2, crm_cd, crm_cd_desc, mocodes, vict_age, vict_sex, vict_descent, premis_cd, premis_desc, status, status_desc, crm_cd_1, crm_cd_2, crm_cd_3, crm_cd_4, lat, lon, weapon_used_cd, weapon_desc, cross_street, location FROM crime_staging) GROUP BY 2
UNION ALL
SELECT 'status_desc' AS column_name, status_desc AS value, count(*) AS n FROM (SELECT DISTINCT dr_no, date_rptd, date_occ, time_occ, area, area_name, rpt_dist_no, part_1_2, crm_cd, crm_cd_desc, mocodes, vict_age, vict_sex, vict_descent, premis_cd, premis_desc, status, status_desc, crm_cd_1, crm_cd_2, crm_cd_3, crm_cd_4, lat, lon, weapon_used_cd, weapon_desc, cross_street, location FROM crime_staging) GROUP BY 2
UNION ALL
SELECT 'weapon_desc' AS column_name, weapon_desc AS value, count(*) AS n FROM (SELECT DISTINCT dr_no, date_rptd, date_occ, time_occ, area, area_name, rpt_dist_no, part_1_2, crm_cd, crm_cd_desc, mocodes, vict_age, vict_sex, vict_descent, premis_cd, premis_desc, status, status_desc, crm_cd_1, crm_cd_2, crm_cd_3, crm_cd_4, lat, lon, weapon_used_cd, weapon_desc, cross_street, location FROM crime_staging) GROUP BY 2
