SELECT column_name, null_percent, CAST(row_number() OVER (ORDER BY null_percent DESC, column_name) AS INTEGER) AS rank FROM (
SELECT 'id' AS column_name, CAST(100 AS DOUBLE) * count(*) FILTER (WHERE "id" IS NULL) / count(*) AS null_percent FROM crime_staging
UNION ALL
SELECT '_c0' AS column_name, CAST(100 AS DOUBLE) * count(*) FILTER (WHERE "_c0" IS NULL) / count(*) AS null_percent FROM crime_staging
UNION ALL
SELECT 'dr_no' AS column_name, CAST(100 AS DOUBLE) * count(*) FILTER (WHERE "dr_no" IS NULL) / count(*) AS null_percent FROM crime_staging
UNION ALL
SELECT 'date_rptd' AS column_name, CAST(100 AS DOUBLE) * count(*) FILTER (WHERE "date_rptd" IS NULL) / count(*) AS null_percent FROM crime_staging
UNION ALL
SELECT 'date_occ' AS column_name, CAST(100 AS DOUBLE) * count(*) FILTER (WHERE "date_occ" IS NULL) / count(*) AS null_percent FROM crime_staging
UNION ALL
SELECT 'time_occ' AS column_name, CAST(100 AS DOUBLE) * count(*) FILTER (WHERE "time_occ" IS NULL) / count(*) AS null_percent FROM crime_staging
UNION ALL
SELECT 'area' AS column_name, CAST(100 AS DOUBLE) * count(*) FILTER (WHERE "area" IS NULL) / count(*) AS null_percent FROM crime_staging
UNION ALL
SELECT 'area_name' AS column_name, CAST(100 AS DOUBLE) * count(*) FILTER (WHERE "area_name" IS NULL) / count(*) AS null_percent FROM crime_staging
UNION ALL
SELECT 'rpt_dist_no' AS column_name, CAST(100 AS DOUBLE) * count(*) FILTER (WHERE "rpt_dist_no" IS NULL) / count(*) AS null_percent FROM crime_staging
UNION ALL
SELECT 'part_1_2' AS column_name, CAST(100 AS DOUBLE) * count(*) FILTER (WHERE "part_1_2" IS NULL) / count(*) AS null_percent FROM crime_staging
UNION ALL
SELECT 'crm_cd' AS column_name, CAST(100 AS DOUBLE) * count(*) FILTER (WHERE "crm_cd" IS NULL) / count(*) AS null_percent FROM crime_staging
UNION ALL
SELECT 'crm_cd_desc' AS column_name, CAST(100 AS DOUBLE) * count(*) FILTER (WHERE "crm_cd_desc" IS NULL) / count(*) AS null_percent FROM crime_staging
UNION ALL
SELECT 'mocodes' AS column_name, CAST(100 AS DOUBLE) * count(*) FILTER (WHERE "mocodes" IS NULL) / count(*) AS null_percent FROM crime_staging
UNION ALL
SELECT 'vict_age' AS column_name, CAST(100 AS DOUBLE) * count(*) FILTER (WHERE "vict_age" IS NULL) / count(*) AS null_percent FROM crime_staging
UNION ALL
SELECT 'vict_sex' AS column_name, CAST(100 AS DOUBLE) * count(*) FILTER (WHERE "vict_sex" IS NULL) / count(*) AS null_percent FROM crime_staging
UNION ALL
SELECT 'vict_descent' AS column_name, CAST(100 AS DOUBLE) * count(*) FILTER (WHERE "vict_descent" IS NULL) / count(*) AS null_percent FROM crime_staging
UNION ALL
SELECT 'premis_cd' AS column_name, CAST(100 AS DOUBLE) * count(*) FILTER (WHERE "premis_cd" IS NULL) / count(*) AS null_percent FROM crime_staging
UNION ALL
SELECT 'premis_desc' AS column_name, CAST(100 AS DOUBLE) * count(*) FILTER (WHERE "premis_desc" IS NULL) / count(*) AS null_percent FROM crime_staging
UNION ALL
SELECT 'status' AS column_name, CAST(100 AS DOUBLE) * count(*) FILTER (WHERE "status" IS NULL) / count(*) AS null_percent FROM crime_staging
UNION ALL
SELECT 'status_desc' AS column_name, CAST(100 AS DOUBLE) * count(*) FILTER (WHERE "status_desc" IS NULL) / count(*) AS null_percent FROM crime_staging
UNION ALL
SELECT 'crm_cd_1' AS column_name, CAST(100 AS DOUBLE) * count(*) FILTER (WHERE "crm_cd_1" IS NULL) / count(*) AS null_percent FROM crime_staging
UNION ALL
SELECT 'crm_cd_2' AS column_name, CAST(100 AS DOUBLE) * count(*) FILTER (WHERE "crm_cd_2" IS NULL) / count(*) AS null_percent FROM crime_staging
UNION ALL
SELECT 'crm_cd_3' AS column_name, CAST(100 AS DOUBLE) * count(*) FILTER (WHERE "crm_cd_3" IS NULL) / count(*) AS null_percent FROM crime_staging
UNION ALL
SELECT 'crm_cd_4' AS column_name, CAST(100 AS DOUBLE) * count(*) FILTER (WHERE "crm_cd_4" IS NULL) / count(*) AS null_percent FROM crime_staging
UNION ALL
SELECT 'lat' AS column_name, CAST(100 AS DOUBLE) * count(*) FILTER (WHERE "lat" IS NULL) / count(*) AS null_percent FROM crime_staging
UNION ALL
SELECT 'lon' AS column_name, CAST(100 AS DOUBLE) * count(*) FILTER (WHERE "lon" IS NULL) / count(*) AS null_percent FROM crime_staging
UNION ALL
SELECT 'weapon_used_cd' AS column_name, CAST(100 AS DOUBLE) * count(*) FILTER (WHERE "weapon_used_cd" IS NULL) / count(*) AS null_percent FROM crime_staging
UNION ALL
SELECT 'weapon_desc' AS column_name, CAST(100 AS DOUBLE) * count(*) FILTER (WHERE "weapon_desc" IS NULL) / count(*) AS null_percent FROM crime_staging
UNION ALL
SELECT 'cross_street' AS column_name, CAST(100 AS DOUBLE) * count(*) FILTER (WHERE "cross_street" IS NULL) / count(*) AS null_percent FROM crime_staging
UNION ALL
SELECT 'location' AS column_name, CAST(100 AS DOUBLE) * count(*) FILTER (WHERE "location" IS NULL) / count(*) AS null_percent FROM crime_staging)
