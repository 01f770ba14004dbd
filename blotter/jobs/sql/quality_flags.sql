WITH s AS (SELECT * FROM crime_staging), tot AS (SELECT count(*) AS n FROM s),
f AS (
  SELECT 'duplicate_row' AS "check", (SELECT count(*) FROM s) - (SELECT count(*) FROM (SELECT DISTINCT dr_no, date_rptd, date_occ, time_occ, area, area_name, rpt_dist_no, part_1_2, crm_cd, crm_cd_desc, mocodes, vict_age, vict_sex, vict_descent, premis_cd, premis_desc, status, status_desc, crm_cd_1, crm_cd_2, crm_cd_3, crm_cd_4, lat, lon, weapon_used_cd, weapon_desc, cross_street, location FROM crime_staging)) AS rows
  UNION ALL SELECT 'invalid_time', count(*) FILTER (WHERE NOT (coalesce(regexp_matches(time_occ, '^[0-9]{1,4}$'), false) AND try_cast(substr(lpad(time_occ, 4, '0'), 1, 2) AS INTEGER) <= 23 AND try_cast(substr(lpad(time_occ, 4, '0'), 3, 2) AS INTEGER) <= 59)) FROM s
  UNION ALL SELECT 'negative_delay', count(*) FILTER (WHERE date_rptd < date_occ) FROM s
  UNION ALL SELECT 'masked_location', count(*) FILTER (WHERE lat = 0 AND lon = 0) FROM s
  UNION ALL SELECT 'missing_location', count(*) FILTER (WHERE lat IS NULL OR lon IS NULL) FROM s
  UNION ALL SELECT 'age_below_1', count(*) FILTER (WHERE vict_age < 1) FROM s
  UNION ALL SELECT 'age_above_100', count(*) FILTER (WHERE vict_age > 100) FROM s
  UNION ALL SELECT 'unknown_descent', count(*) FILTER (WHERE vict_descent IS NOT NULL AND vict_descent NOT IN (SELECT code FROM code_labels WHERE list_name = 'descent')) FROM s
  UNION ALL SELECT 'missing_sex', count(*) FILTER (WHERE vict_sex IS NULL) FROM s)
SELECT "check", CAST(rows AS BIGINT) AS rows, CASE WHEN tot.n > 0 THEN CAST(100 AS DOUBLE) * rows / tot.n END AS share FROM f, tot
