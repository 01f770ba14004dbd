SELECT area, period, CAST(n AS DOUBLE) AS value FROM (
WITH c AS (SELECT area, CAST(date_trunc('month', date_occ) AS DATE) AS period, count(*) AS n FROM (SELECT DISTINCT dr_no, date_rptd, date_occ, time_occ, area, area_name, rpt_dist_no, part_1_2, crm_cd, crm_cd_desc, mocodes, vict_age, vict_sex, vict_descent, premis_cd, premis_desc, status, status_desc, crm_cd_1, crm_cd_2, crm_cd_3, crm_cd_4, lat, lon, weapon_used_cd, weapon_desc, cross_street, location FROM crime_staging) i WHERE area IS NOT NULL AND date_occ IS NOT NULL GROUP BY ALL),
b AS (SELECT area, min(period) lo, max(period) hi FROM c GROUP BY ALL),
g AS (SELECT area, CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS period FROM b)
SELECT area, period, CAST(coalesce(n, 0) AS BIGINT) AS n FROM g LEFT JOIN c USING (area, period))
