SELECT CAST(row_number() OVER (ORDER BY p) AS INTEGER) AS position, column_name FROM (
SELECT 0 AS p, 'id' AS column_name, count("id") AS nn FROM crime_staging
UNION ALL
SELECT 1 AS p, '_c0' AS column_name, count("_c0") AS nn FROM crime_staging
UNION ALL
SELECT 2 AS p, 'dr_no' AS column_name, count("dr_no") AS nn FROM crime_staging
UNION ALL
SELECT 3 AS p, 'date_rptd' AS column_name, count("date_rptd") AS nn FROM crime_staging
UNION ALL
SELECT 4 AS p, 'date_occ' AS column_name, count("date_occ") AS nn FROM crime_staging
UNION ALL
SELECT 5 AS p, 'time_occ' AS column_name, count("time_occ") AS nn FROM crime_staging
UNION ALL
SELECT 6 AS p, 'area' AS column_name, count("area") AS nn FROM crime_staging
UNION ALL
SELECT 7 AS p, 'area_name' AS column_name, count("area_name") AS nn FROM crime_staging
UNION ALL
SELECT 8 AS p, 'rpt_dist_no' AS column_name, count("rpt_dist_no") AS nn FROM crime_staging
UNION ALL
SELECT 9 AS p, 'part_1_2' AS column_name, count("part_1_2") AS nn FROM crime_staging
UNION ALL
SELECT 10 AS p, 'crm_cd' AS column_name, count("crm_cd") AS nn FROM crime_staging
UNION ALL
SELECT 11 AS p, 'crm_cd_desc' AS column_name, count("crm_cd_desc") AS nn FROM crime_staging
UNION ALL
SELECT 12 AS p, 'mocodes' AS column_name, count("mocodes") AS nn FROM crime_staging
UNION ALL
SELECT 13 AS p, 'vict_age' AS column_name, count("vict_age") AS nn FROM crime_staging
UNION ALL
SELECT 14 AS p, 'vict_sex' AS column_name, count("vict_sex") AS nn FROM crime_staging
UNION ALL
SELECT 15 AS p, 'vict_descent' AS column_name, count("vict_descent") AS nn FROM crime_staging
UNION ALL
SELECT 16 AS p, 'premis_cd' AS column_name, count("premis_cd") AS nn FROM crime_staging
UNION ALL
SELECT 17 AS p, 'premis_desc' AS column_name, count("premis_desc") AS nn FROM crime_staging
UNION ALL
SELECT 18 AS p, 'status' AS column_name, count("status") AS nn FROM crime_staging
UNION ALL
SELECT 19 AS p, 'status_desc' AS column_name, count("status_desc") AS nn FROM crime_staging
UNION ALL
SELECT 20 AS p, 'crm_cd_1' AS column_name, count("crm_cd_1") AS nn FROM crime_staging
UNION ALL
SELECT 21 AS p, 'crm_cd_2' AS column_name, count("crm_cd_2") AS nn FROM crime_staging
UNION ALL
SELECT 22 AS p, 'crm_cd_3' AS column_name, count("crm_cd_3") AS nn FROM crime_staging
UNION ALL
SELECT 23 AS p, 'crm_cd_4' AS column_name, count("crm_cd_4") AS nn FROM crime_staging
UNION ALL
SELECT 24 AS p, 'lat' AS column_name, count("lat") AS nn FROM crime_staging
UNION ALL
SELECT 25 AS p, 'lon' AS column_name, count("lon") AS nn FROM crime_staging
UNION ALL
SELECT 26 AS p, 'weapon_used_cd' AS column_name, count("weapon_used_cd") AS nn FROM crime_staging
UNION ALL
SELECT 27 AS p, 'weapon_desc' AS column_name, count("weapon_desc") AS nn FROM crime_staging
UNION ALL
SELECT 28 AS p, 'cross_street' AS column_name, count("cross_street") AS nn FROM crime_staging
UNION ALL
SELECT 29 AS p, 'location' AS column_name, count("location") AS nn FROM crime_staging) WHERE nn > 0
