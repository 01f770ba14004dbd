SELECT CAST(year(date_occ) AS INTEGER) AS year, NULLIF(count(*) FILTER (WHERE month(date_occ) = 1), 0) AS m01, NULLIF(count(*) FILTER (WHERE month(date_occ) = 2), 0) AS m02, NULLIF(count(*) FILTER (WHERE month(date_occ) = 3), 0) AS m03, NULLIF(count(*) FILTER (WHERE month(date_occ) = 4), 0) AS m04, NULLIF(count(*) FILTER (WHERE month(date_occ) = 5), 0) AS m05, NULLIF(count(*) FILTER (WHERE month(date_occ) = 6), 0) AS m06, NULLIF(count(*) FILTER (WHERE month(date_occ) = 7), 0) AS m07, NULLIF(count(*) FILTER (WHERE month(date_occ) = 8), 0) AS m08, NULLIF(count(*) FILTER (WHERE month(date_occ) = 9), 0) AS m09, NULLIF(count(*) FILTER (WHERE month(date_occ) = 10), 0) AS m10, NULLIF(count(*) FILTER (WHERE month(date_occ) = 11), 0) AS m11, NULLIF(count(*) FILTER (WHERE month(date_occ) = 12), 0) AS m12
FROM (SELECT DISTINCT dr_no, date_rptd, date_occ, time_occ, area, area_name, rpt_dist_no, part_1_2, crm_cd, crm_cd_desc, mocodes, vict_age, vict_sex, vict_descent, premis_cd, premis_desc, status, status_desc, crm_cd_1, crm_cd_2, crm_cd_3, crm_cd_4, lat, lon, weapon_used_cd, weapon_desc, cross_street, location FROM crime_staging) WHERE date_occ IS NOT NULL GROUP BY 1
