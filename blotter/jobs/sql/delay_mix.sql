WITH r AS (SELECT array_to_string(list_transform(regexp_extract_all(regexp_replace(replace(trim(regexp_replace(crm_cd_desc, '\(.*?\)', '', 'g'), ' '), ',', '-'), '^\s+|\s+$', '', 'g'), '(\p{L}+|\P{L}+)'), lambda r: CASE WHEN regexp_matches(r, '^\p{L}') THEN upper(r[1]) || lower(r[2:]) ELSE r END), '') AS crime_description, CASE WHEN CAST(date_diff('day', date_occ, date_rptd) AS INTEGER) = 0 THEN 'Same day' WHEN CAST(date_diff('day', date_occ, date_rptd) AS INTEGER) = 1 THEN '1 day' WHEN CAST(date_diff('day', date_occ, date_rptd) AS INTEGER) = 2 THEN '2 days' WHEN CAST(date_diff('day', date_occ, date_rptd) AS INTEGER) BETWEEN 3 AND 7 THEN '3-7 days' WHEN CAST(date_diff('day', date_occ, date_rptd) AS INTEGER) BETWEEN 8 AND 30 THEN '8-30 days' WHEN CAST(date_diff('day', date_occ, date_rptd) AS INTEGER) BETWEEN 31 AND 365 THEN '1 month-1 year' WHEN CAST(date_diff('day', date_occ, date_rptd) AS INTEGER) > 365 THEN 'More than 1 year' END AS delay_category FROM (SELECT DISTINCT dr_no, date_rptd, date_occ, time_occ, area, area_name, rpt_dist_no, part_1_2, crm_cd, crm_cd_desc, mocodes, vict_age, vict_sex, vict_descent, premis_cd, premis_desc, status, status_desc, crm_cd_1, crm_cd_2, crm_cd_3, crm_cd_4, lat, lon, weapon_used_cd, weapon_desc, cross_street, location FROM crime_staging) WHERE crm_cd_desc IS NOT NULL),
t AS (SELECT crime_description FROM (SELECT crime_description, count(*) AS n FROM r GROUP BY 1) ORDER BY n DESC, crime_description LIMIT 15),
cats AS (SELECT unnest(['Same day', '1 day', '2 days', '3-7 days', '8-30 days', '1 month-1 year', 'More than 1 year']) AS delay_category),
c AS (SELECT crime_description, delay_category, count(*) AS n FROM r WHERE delay_category IS NOT NULL GROUP BY 1, 2)
SELECT t.crime_description, cats.delay_category,
  CAST(coalesce(c.n, 0) AS DOUBLE) / NULLIF(sum(coalesce(c.n, 0)) OVER (PARTITION BY t.crime_description), 0) AS share
FROM t CROSS JOIN cats LEFT JOIN c ON c.crime_description = t.crime_description AND c.delay_category = cats.delay_category
