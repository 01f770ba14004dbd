SELECT CAST(row_number() OVER (ORDER BY n DESC, weapon_description) AS INTEGER) AS rank, weapon_description, n FROM (
  SELECT array_to_string(list_transform(regexp_extract_all(regexp_replace(replace(trim(regexp_replace(coalesce(weapon_desc, 'Data Missing'), '\(.*?\)', '', 'g'), ' '), ',', '-'), '^\s+|\s+$', '', 'g'), '(\p{L}+|\P{L}+)'), lambda r: CASE WHEN regexp_matches(r, '^\p{L}') THEN upper(r[1]) || lower(r[2:]) ELSE r END), '') AS weapon_description, count(*) AS n FROM (SELECT DISTINCT dr_no, date_rptd, date_occ, time_occ, area, area_name, rpt_dist_no, part_1_2, crm_cd, crm_cd_desc, mocodes, vict_age, vict_sex, vict_descent, premis_cd, premis_desc, status, status_desc, crm_cd_1, crm_cd_2, crm_cd_3, crm_cd_4, lat, lon, weapon_used_cd, weapon_desc, cross_street, location FROM crime_staging) i WHERE TRUE GROUP BY 1
) c WHERE weapon_description IS NOT NULL QUALIFY rank <= 10
