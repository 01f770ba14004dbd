SELECT 'dr_no' AS column_name, count(DISTINCT dr_no) AS distinct_values FROM crime_staging
UNION ALL
SELECT 'date_rptd' AS column_name, count(DISTINCT date_rptd) AS distinct_values FROM crime_staging
UNION ALL
SELECT 'date_occ' AS column_name, count(DISTINCT date_occ) AS distinct_values FROM crime_staging
UNION ALL
SELECT 'time_occ' AS column_name, count(DISTINCT time_occ) AS distinct_values FROM crime_staging
UNION ALL
SELECT 'area' AS column_name, count(DISTINCT area) AS distinct_values FROM crime_staging
UNION ALL
SELECT 'area_name' AS column_name, count(DISTINCT area_name) AS distinct_values FROM crime_staging
UNION ALL
SELECT 'rpt_dist_no' AS column_name, count(DISTINCT rpt_dist_no) AS distinct_values FROM crime_staging
UNION ALL
SELECT 'part_1_2' AS column_name, count(DISTINCT part_1_2) AS distinct_values FROM crime_staging
UNION ALL
SELECT 'crm_cd' AS column_name, count(DISTINCT crm_cd) AS distinct_values FROM crime_staging
UNION ALL
SELECT 'crm_cd_desc' AS column_name, count(DISTINCT crm_cd_desc) AS distinct_values FROM crime_staging
UNION ALL
SELECT 'mocodes' AS column_name, count(DISTINCT mocodes) AS distinct_values FROM crime_staging
UNION ALL
SELECT 'vict_age' AS column_name, count(DISTINCT vict_age) AS distinct_values FROM crime_staging
UNION ALL
SELECT 'vict_sex' AS column_name, count(DISTINCT vict_sex) AS distinct_values FROM crime_staging
UNION ALL
SELECT 'vict_descent' AS column_name, count(DISTINCT vict_descent) AS distinct_values FROM crime_staging
UNION ALL
SELECT 'premis_cd' AS column_name, count(DISTINCT premis_cd) AS distinct_values FROM crime_staging
UNION ALL
SELECT 'premis_desc' AS column_name, count(DISTINCT premis_desc) AS distinct_values FROM crime_staging
UNION ALL
SELECT 'status' AS column_name, count(DISTINCT status) AS distinct_values FROM crime_staging
UNION ALL
SELECT 'status_desc' AS column_name, count(DISTINCT status_desc) AS distinct_values FROM crime_staging
UNION ALL
SELECT 'crm_cd_1' AS column_name, count(DISTINCT crm_cd_1) AS distinct_values FROM crime_staging
UNION ALL
SELECT 'crm_cd_2' AS column_name, count(DISTINCT crm_cd_2) AS distinct_values FROM crime_staging
UNION ALL
SELECT 'crm_cd_3' AS column_name, count(DISTINCT crm_cd_3) AS distinct_values FROM crime_staging
UNION ALL
SELECT 'crm_cd_4' AS column_name, count(DISTINCT crm_cd_4) AS distinct_values FROM crime_staging
UNION ALL
SELECT 'lat' AS column_name, count(DISTINCT lat) AS distinct_values FROM crime_staging
UNION ALL
SELECT 'lon' AS column_name, count(DISTINCT lon) AS distinct_values FROM crime_staging
UNION ALL
SELECT 'weapon_used_cd' AS column_name, count(DISTINCT weapon_used_cd) AS distinct_values FROM crime_staging
UNION ALL
SELECT 'weapon_desc' AS column_name, count(DISTINCT weapon_desc) AS distinct_values FROM crime_staging
UNION ALL
SELECT 'cross_street' AS column_name, count(DISTINCT cross_street) AS distinct_values FROM crime_staging
UNION ALL
SELECT 'location' AS column_name, count(DISTINCT location) AS distinct_values FROM crime_staging
