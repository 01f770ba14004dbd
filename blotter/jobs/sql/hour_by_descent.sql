WITH d AS (SELECT CASE WHEN i.vict_descent IS NULL THEN 'Data Missing' ELSE coalesce(dl.label, i.vict_descent) END AS victim_descent, CASE WHEN (coalesce(regexp_matches(i.time_occ, '^[0-9]{1,4}$'), false) AND try_cast(substr(lpad(i.time_occ, 4, '0'), 1, 2) AS INTEGER) <= 23 AND try_cast(substr(lpad(i.time_occ, 4, '0'), 3, 2) AS INTEGER) <= 59) THEN try_cast(substr(lpad(i.time_occ, 4, '0'), 1, 2) AS INTEGER) END AS hour FROM (SELECT DISTINCT dr_no, date_rptd, date_occ, time_occ, area, area_name, rpt_dist_no, part_1_2, crm_cd, crm_cd_desc, mocodes, vict_age, vict_sex, vict_descent, premis_cd, premis_desc, status, status_desc, crm_cd_1, crm_cd_2, crm_cd_3, crm_cd_4, lat, lon, weapon_used_cd, weapon_desc, cross_street, location FROM crime_staging) i LEFT JOIN (SELECT DISTINCT code, label FROM code_labels WHERE list_name = 'descent') dl ON dl.code = i.vict_descent),
t AS (SELECT victim_descent FROM (SELECT victim_descent, count(*) AS n FROM d GROUP BY 1) ORDER BY n DESC, victim_descent LIMIT 10)
SELECT hour, victim_descent, count(*) AS n FROM d WHERE hour IS NOT NULL AND victim_descent IN (SELECT victim_descent FROM t) GROUP BY 1, 2
