SELECT 1 AS position, 'id' AS column_name, 'bigint' AS data_type, count("id") AS non_null FROM crime_staging
UNION ALL
SELECT 2 AS position, '_c0' AS column_name, 'int' AS data_type, count("_c0") AS non_null FROM crime_staging
UNION ALL
SELECT 3 AS position, 'dr_no' AS column_name, 'string' AS data_type, count("dr_no") AS non_null FROM crime_staging
UNION ALL
SELECT 4 AS position, 'date_rptd' AS column_name, 'date' AS data_type, count("date_rptd") AS non_null FROM crime_staging
UNION ALL
SELECT 5 AS position, 'date_occ' AS column_name, 'date' AS data_type, count("date_occ") AS non_null FROM crime_staging
UNION ALL
SELECT 6 AS position, 'time_occ' AS column_name, 'string' AS data_type, count("time_occ") AS non_null FROM crime_staging
UNION ALL
SELECT 7 AS position, 'area' AS column_name, 'string' AS data_type, count("area") AS non_null FROM crime_staging
UNION ALL
SELECT 8 AS position, 'area_name' AS column_name, 'string' AS data_type, count("area_name") AS non_null FROM crime_staging
UNION ALL
SELECT 9 AS position, 'rpt_dist_no' AS column_name, 'string' AS data_type, count("rpt_dist_no") AS non_null FROM crime_staging
UNION ALL
SELECT 10 AS position, 'part_1_2' AS column_name, 'int' AS data_type, count("part_1_2") AS non_null FROM crime_staging
UNION ALL
SELECT 11 AS position, 'crm_cd' AS column_name, 'int' AS data_type, count("crm_cd") AS non_null FROM crime_staging
UNION ALL
SELECT 12 AS position, 'crm_cd_desc' AS column_name, 'string' AS data_type, count("crm_cd_desc") AS non_null FROM crime_staging
UNION ALL
SELECT 13 AS position, 'mocodes' AS column_name, 'string' AS data_type, count("mocodes") AS non_null FROM crime_staging
UNION ALL
SELECT 14 AS position, 'vict_age' AS column_name, 'int' AS data_type, count("vict_age") AS non_null FROM crime_staging
UNION ALL
SELECT 15 AS position, 'vict_sex' AS column_name, 'string' AS data_type, count("vict_sex") AS non_null FROM crime_staging
UNION ALL
SELECT 16 AS position, 'vict_descent' AS column_name, 'string' AS data_type, count("vict_descent") AS non_null FROM crime_staging
UNION ALL
SELECT 17 AS position, 'premis_cd' AS column_name, 'string' AS data_type, count("premis_cd") AS non_null FROM crime_staging
UNION ALL
SELECT 18 AS position, 'premis_desc' AS column_name, 'string' AS data_type, count("premis_desc") AS non_null FROM crime_staging
UNION ALL
SELECT 19 AS position, 'status' AS column_name, 'string' AS data_type, count("status") AS non_null FROM crime_staging
UNION ALL
SELECT 20 AS position, 'status_desc' AS column_name, 'string' AS data_type, count("status_desc") AS non_null FROM crime_staging
UNION ALL
SELECT 21 AS position, 'crm_cd_1' AS column_name, 'string' AS data_type, count("crm_cd_1") AS non_null FROM crime_staging
UNION ALL
SELECT 22 AS position, 'crm_cd_2' AS column_name, 'string' AS data_type, count("crm_cd_2") AS non_null FROM crime_staging
UNION ALL
SELECT 23 AS position, 'crm_cd_3' AS column_name, 'string' AS data_type, count("crm_cd_3") AS non_null FROM crime_staging
UNION ALL
SELECT 24 AS position, 'crm_cd_4' AS column_name, 'string' AS data_type, count("crm_cd_4") AS non_null FROM crime_staging
UNION ALL
SELECT 25 AS position, 'lat' AS column_name, 'double' AS data_type, count("lat") AS non_null FROM crime_staging
UNION ALL
SELECT 26 AS position, 'lon' AS column_name, 'double' AS data_type, count("lon") AS non_null FROM crime_staging
UNION ALL
SELECT 27 AS position, 'weapon_used_cd' AS column_name, 'string' AS data_type, count("weapon_used_cd") AS non_null FROM crime_staging
UNION ALL
SELECT 28 AS position, 'weapon_desc' AS column_name, 'string' AS data_type, count("weapon_desc") AS non_null FROM crime_staging
UNION ALL
SELECT 29 AS position, 'cross_street' AS column_name, 'string' AS data_type, count("cross_street") AS non_null FROM crime_staging
UNION ALL
SELECT 30 AS position, 'location' AS column_name, 'string' AS data_type, count("location") AS non_null FROM crime_staging
