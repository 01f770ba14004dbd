SELECT rank, crime_description, n, CAST(100 AS DOUBLE) * n / total AS share, CAST(100 AS DOUBLE) * cum_n / total AS cum_share FROM (
  SELECT CAST(row_number() OVER (ORDER BY n DESC, crime_description) AS INTEGER) AS rank, crime_description, n,
         sum(n) OVER (ORDER BY n DESC, crime_description ROWS UNBOUNDED PRECEDING) AS cum_n, sum(n) OVER () AS total
  FROM (SELECT array_to_string(list_transform(regexp_extract_all(regexp_replace(replace(trim(regexp_replace(crm_cd_desc, '\(.*?\)', '', 'g'), ' '), ',', '-'), '^\s+|\s+$', '', 'g'), '(\p{L}+|\P{L}+)'), lambda r: CASE WHEN regexp_matches(r, '^\p{L}') THEN upper(r[1]) || lower(r[2:]) ELSE r END), '') AS crime_description, count(*) AS n FROM (SELECT DISTINCT dr_no, date_rptd, date_occ, time_occ, area, area_name, rpt_dist_no, part_1_2, crm_cd, crm_cd_desc, mocodes, vict_age, vict_sex, vict_descent, premis_cd, premis_desc, status, status_desc, crm_cd_1, crm_cd_2, crm_cd_3, crm_cd_4, lat, lon, weapon_used_cd, weapon_desc, cross_street, location FROM crime_staging) WHERE crm_cd_desc IS NOT NULL GROUP BY 1))
WHERE 100 * cum_n <= 75 * total
