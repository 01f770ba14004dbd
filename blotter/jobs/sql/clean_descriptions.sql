SELECT source, raw, array_to_string(list_transform(regexp_extract_all(regexp_replace(replace(trim(regexp_replace(raw, '\(.*?\)', '', 'g'), ' '), ',', '-'), '^\s+|\s+$', '', 'g'), '(\p{L}+|\P{L}+)'), lambda r: CASE WHEN regexp_matches(r, '^\p{L}') THEN upper(r[1]) || lower(r[2:]) ELSE r END), '') AS cleaned, array_to_string(list_transform(string_split(trim(replace(trim(regexp_replace(raw, '\(.*?\)', '', 'g'), ' '), ',', '-'), ' '), ' '), lambda w: upper(w[1]) || lower(w[2:])), ' ') AS cleaned_etl FROM (
  SELECT DISTINCT 'crime' AS source, crm_cd_desc AS raw FROM crime_staging WHERE crm_cd_desc IS NOT NULL
  UNION SELECT DISTINCT 'weapon', coalesce(weapon_desc, 'Data Missing') FROM crime_staging)
