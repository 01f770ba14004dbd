WITH r AS (SELECT CAST(date_trunc('month', date_occ) AS DATE) AS month_period, CASE WHEN (coalesce(regexp_matches(time_occ, '^[0-9]{1,4}$'), false) AND try_cast(substr(lpad(time_occ, 4, '0'), 1, 2) AS INTEGER) <= 23 AND try_cast(substr(lpad(time_occ, 4, '0'), 3, 2) AS INTEGER) <= 59) THEN CAST((try_cast(substr(lpad(time_occ, 4, '0'), 1, 2) AS INTEGER) - try_cast(substr(lpad(time_occ, 4, '0'), 1, 2) AS INTEGER) % 2) AS VARCHAR) || '-' || CAST((try_cast(substr(lpad(time_occ, 4, '0'), 1, 2) AS INTEGER) - try_cast(substr(lpad(time_occ, 4, '0'), 1, 2) AS INTEGER) % 2) + 2 AS VARCHAR) END AS time_slot FROM (SELECT DISTINCT dr_no, date_rptd, date_occ, time_occ, area, area_name, rpt_dist_no, part_1_2, crm_cd, crm_cd_desc, mocodes, vict_age, vict_sex, vict_descent, premis_cd, premis_desc, status, status_desc, crm_cd_1, crm_cd_2, crm_cd_3, crm_cd_4, lat, lon, weapon_used_cd, weapon_desc, cross_street, location FROM crime_staging) WHERE date_occ IS NOT NULL),
c AS (SELECT month_period, time_slot, count(*) AS n FROM r WHERE time_slot IS NOT NULL GROUP BY 1, 2),
m AS (SELECT DISTINCT month_period FROM c),
s AS (SELECT CAST(a AS VARCHAR) || '-' || CAST(a + 2 AS VARCHAR) AS time_slot FROM range(0, 24, 2) t(a))
SELECT m.month_period, s.time_slot, coalesce(c.n, 0) AS n FROM m CROSS JOIN s LEFT JOIN c USING (month_period, time_slot)
