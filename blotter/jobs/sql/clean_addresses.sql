SELECT location, regexp_replace(array_to_string(list_transform(regexp_extract_all(regexp_replace(location, '^\s+|\s+$', '', 'g'), '(\p{L}+|\P{L}+)'), lambda r: CASE WHEN regexp_matches(r, '^\p{L}') THEN upper(r[1]) || lower(r[2:]) ELSE r END), ''), ' +', ' ', 'g') AS street_address, regexp_replace(array_to_string(list_transform(string_split(trim(location, ' '), ' '), lambda w: upper(w[1]) || lower(w[2:])), ' '), ' +', ' ', 'g') AS street_address_etl FROM (SELECT DISTINCT location FROM crime_staging)
