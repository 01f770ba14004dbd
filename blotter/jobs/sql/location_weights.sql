SELECT CAST(row_number() OVER (ORDER BY n DESC, crime_location) AS INTEGER) AS rank, crime_location, n FROM (
  SELECT replace(array_to_string(list_transform(regexp_extract_all(regexp_replace(coalesce(premis_desc, 'Data Missing'), '^\s+|\s+$', '', 'g'), '(\p{L}+|\P{L}+)'), lambda r: CASE WHEN regexp_matches(r, '^\p{L}') THEN upper(r[1]) || lower(r[2:]) ELSE r END), ''), '*', '') AS crime_location, count(*) AS n FROM (SELECT DISTINCT dr_no, date_rptd, date_occ, time_occ, area, area_name, rpt_dist_no, part_1_2, crm_cd, crm_cd_desc, mocodes, vict_age, vict_sex, vict_descent, premis_cd, premis_desc, status, status_desc, crm_cd_1, crm_cd_2, crm_cd_3, crm_cd_4, lat, lon, weapon_used_cd, weapon_desc, cross_street, location FROM crime_staging) i WHERE TRUE GROUP BY 1
) c WHERE crime_location IS NOT NULL QUALIFY rank <= 200
