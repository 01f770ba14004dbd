SELECT premis_desc, replace(array_to_string(list_transform(regexp_extract_all(regexp_replace(coalesce(premis_desc, 'Data Missing'), '^\s+|\s+$', '', 'g'), '(\p{L}+|\P{L}+)'), lambda r: CASE WHEN regexp_matches(r, '^\p{L}') THEN upper(r[1]) || lower(r[2:]) ELSE r END), ''), '*', '') AS crime_location, replace(array_to_string(list_transform(string_split(trim(coalesce(premis_desc, 'Data Missing'), ' '), ' '), lambda w: upper(w[1]) || lower(w[2:])), ' '), '*', '') AS crime_location_etl FROM (SELECT DISTINCT premis_desc FROM crime_staging)
