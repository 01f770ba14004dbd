SELECT first_date, last_date, days, total, CAST(CASE WHEN days <> 0 THEN floor(total / days) END AS BIGINT) AS per_day FROM (
  SELECT min(date_occ) AS first_date, max(date_occ) AS last_date, CAST(date_diff('day', min(date_occ), max(date_occ)) AS INTEGER) AS days,
         count(*) AS total FROM (SELECT DISTINCT dr_no, date_rptd, date_occ, time_occ, area, area_name, rpt_dist_no, part_1_2, crm_cd, crm_cd_desc, mocodes, vict_age, vict_sex, vict_descent, premis_cd, premis_desc, status, status_desc, crm_cd_1, crm_cd_2, crm_cd_3, crm_cd_4, lat, lon, weapon_used_cd, weapon_desc, cross_street, location FROM crime_staging) WHERE date_occ IS NOT NULL)
