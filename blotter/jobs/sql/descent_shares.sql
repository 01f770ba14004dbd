WITH c AS (SELECT CASE WHEN i.vict_descent IS NULL THEN 'Data Missing' ELSE coalesce(dl.label, i.vict_descent) END AS victim_descent, count(*) AS n FROM (SELECT DISTINCT dr_no, date_rptd, date_occ, time_occ, area, area_name, rpt_dist_no, part_1_2, crm_cd, crm_cd_desc, mocodes, vict_age, vict_sex, vict_descent, premis_cd, premis_desc, status, status_desc, crm_cd_1, crm_cd_2, crm_cd_3, crm_cd_4, lat, lon, weapon_used_cd, weapon_desc, cross_street, location FROM crime_staging) i LEFT JOIN (SELECT DISTINCT code, label FROM code_labels WHERE list_name = 'descent') dl ON dl.code = i.vict_descent GROUP BY 1),
r AS (SELECT *, row_number() OVER (ORDER BY n DESC, victim_descent) AS rk FROM c),
u AS (SELECT CAST(rk AS INTEGER) AS rank, victim_descent, n FROM r WHERE rk <= 5
      UNION ALL SELECT 6, 'Others Races', CAST(coalesce(sum(n) FILTER (WHERE rk > 5), 0) AS BIGINT) FROM r)
SELECT rank, victim_descent, n, CAST(100 AS DOUBLE) * n / sum(n) OVER () AS percent,
  victim_descent || ': ' || printf('%.1f', CAST(100 AS DOUBLE) * n / sum(n) OVER ()) || '%' AS label FROM u
