SELECT period, n AS crime_count, n / CAST(3800000 AS DOUBLE) * CAST(100000 AS DOUBLE) AS crime_rate, strftime(period, '%b-%Y') AS month_year,
  CAST(row_number() OVER (ORDER BY period) - 1 AS INTEGER) AS sl_no
FROM (
WITH c AS (SELECT CAST(date_trunc('month', date_occ) AS DATE) AS period, count(*) AS n FROM (SELECT DISTINCT dr_no, date_rptd, date_occ, time_occ, area, area_name, rpt_dist_no, part_1_2, crm_cd, crm_cd_desc, mocodes, vict_age, vict_sex, vict_descent, premis_cd, premis_desc, status, status_desc, crm_cd_1, crm_cd_2, crm_cd_3, crm_cd_4, lat, lon, weapon_used_cd, weapon_desc, cross_street, location FROM crime_staging) i WHERE date_occ IS NOT NULL GROUP BY ALL),
b AS (SELECT min(period) lo, max(period) hi FROM c GROUP BY ALL),
g AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS period FROM b)
SELECT period, CAST(coalesce(n, 0) AS BIGINT) AS n FROM g LEFT JOIN c USING (period)) WHERE period < (SELECT max(period) FROM (
WITH c AS (SELECT CAST(date_trunc('month', date_occ) AS DATE) AS period, count(*) AS n FROM (SELECT DISTINCT dr_no, date_rptd, date_occ, time_occ, area, area_name, rpt_dist_no, part_1_2, crm_cd, crm_cd_desc, mocodes, vict_age, vict_sex, vict_descent, premis_cd, premis_desc, status, status_desc, crm_cd_1, crm_cd_2, crm_cd_3, crm_cd_4, lat, lon, weapon_used_cd, weapon_desc, cross_street, location FROM crime_staging) i WHERE date_occ IS NOT NULL GROUP BY ALL),
b AS (SELECT min(period) lo, max(period) hi FROM c GROUP BY ALL),
g AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS period FROM b)
SELECT period, CAST(coalesce(n, 0) AS BIGINT) AS n FROM g LEFT JOIN c USING (period)))
