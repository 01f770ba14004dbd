SELECT i.dr_no, i.date_rptd AS date_reported, i.date_occ AS date_occurred,
  CASE WHEN (coalesce(regexp_matches(i.time_occ, '^[0-9]{1,4}$'), false) AND try_cast(substr(lpad(i.time_occ, 4, '0'), 1, 2) AS INTEGER) <= 23 AND try_cast(substr(lpad(i.time_occ, 4, '0'), 3, 2) AS INTEGER) <= 59) THEN substr(lpad(i.time_occ, 4, '0'), 1, 2) || ':' || substr(lpad(i.time_occ, 4, '0'), 3, 2) END AS time_occurred,
  CASE WHEN (coalesce(regexp_matches(i.time_occ, '^[0-9]{1,4}$'), false) AND try_cast(substr(lpad(i.time_occ, 4, '0'), 1, 2) AS INTEGER) <= 23 AND try_cast(substr(lpad(i.time_occ, 4, '0'), 3, 2) AS INTEGER) <= 59) THEN try_cast(substr(lpad(i.time_occ, 4, '0'), 1, 2) AS INTEGER) END AS hour_occurred, i.area AS area_code, i.area_name, i.rpt_dist_no, i.part_1_2, i.crm_cd AS crime_code,
  array_to_string(list_transform(regexp_extract_all(regexp_replace(replace(trim(regexp_replace(i.crm_cd_desc, '\(.*?\)', '', 'g'), ' '), ',', '-'), '^\s+|\s+$', '', 'g'), '(\p{L}+|\P{L}+)'), lambda r: CASE WHEN regexp_matches(r, '^\p{L}') THEN upper(r[1]) || lower(r[2:]) ELSE r END), '') AS crime_description, coalesce(i.mocodes, 'Data Missing') AS modus_operandi, i.vict_age AS victim_age,
  CASE WHEN i.vict_sex IS NULL THEN 'Data Missing' WHEN i.vict_sex = 'M' THEN 'Male' WHEN i.vict_sex = 'F' THEN 'Female' WHEN i.vict_sex IN ('X', 'H', '-') THEN 'Unknown' ELSE i.vict_sex END AS victim_gender, CASE WHEN i.vict_descent IS NULL THEN 'Data Missing' ELSE coalesce(dl.label, i.vict_descent) END AS victim_descent, replace(array_to_string(list_transform(regexp_extract_all(regexp_replace(coalesce(i.premis_desc, 'Data Missing'), '^\s+|\s+$', '', 'g'), '(\p{L}+|\P{L}+)'), lambda r: CASE WHEN regexp_matches(r, '^\p{L}') THEN upper(r[1]) || lower(r[2:]) ELSE r END), ''), '*', '') AS crime_location,
  i.status_desc AS case_status, CASE WHEN i.lat = 0 THEN NULL ELSE i.lat END AS latitude, CASE WHEN i.lon = 0 THEN NULL ELSE i.lon END AS longitude,
  array_to_string(list_transform(regexp_extract_all(regexp_replace(replace(trim(regexp_replace(coalesce(i.weapon_desc, 'Data Missing'), '\(.*?\)', '', 'g'), ' '), ',', '-'), '^\s+|\s+$', '', 'g'), '(\p{L}+|\P{L}+)'), lambda r: CASE WHEN regexp_matches(r, '^\p{L}') THEN upper(r[1]) || lower(r[2:]) ELSE r END), '') AS weapon_description, coalesce(i.cross_street, 'Data Missing') AS cross_street,
  regexp_replace(array_to_string(list_transform(regexp_extract_all(regexp_replace(i.location, '^\s+|\s+$', '', 'g'), '(\p{L}+|\P{L}+)'), lambda r: CASE WHEN regexp_matches(r, '^\p{L}') THEN upper(r[1]) || lower(r[2:]) ELSE r END), ''), ' +', ' ', 'g') AS street_address,
  CASE WHEN i.vict_age IS NULL OR i.vict_age < 1 THEN 'Unknown' WHEN i.vict_age <= 12 THEN 'Child' WHEN i.vict_age <= 17 THEN 'Teenager' WHEN i.vict_age <= 64 THEN 'Adult' ELSE 'Old' END AS age_group,
  CAST(date_diff('day', i.date_occ, i.date_rptd) AS INTEGER) AS delay_time,
  CASE WHEN CAST(date_diff('day', i.date_occ, i.date_rptd) AS INTEGER) = 0 THEN 'Same day' WHEN CAST(date_diff('day', i.date_occ, i.date_rptd) AS INTEGER) = 1 THEN '1 day' WHEN CAST(date_diff('day', i.date_occ, i.date_rptd) AS INTEGER) = 2 THEN '2 days' WHEN CAST(date_diff('day', i.date_occ, i.date_rptd) AS INTEGER) BETWEEN 3 AND 7 THEN '3-7 days' WHEN CAST(date_diff('day', i.date_occ, i.date_rptd) AS INTEGER) BETWEEN 8 AND 30 THEN '8-30 days' WHEN CAST(date_diff('day', i.date_occ, i.date_rptd) AS INTEGER) BETWEEN 31 AND 365 THEN '1 month-1 year' WHEN CAST(date_diff('day', i.date_occ, i.date_rptd) AS INTEGER) > 365 THEN 'More than 1 year' END AS delay_category,
  CAST(date_trunc('week', i.date_occ) AS DATE) AS week_period, CAST(date_trunc('month', i.date_occ) AS DATE) AS month_period,
  CASE WHEN (coalesce(regexp_matches(i.time_occ, '^[0-9]{1,4}$'), false) AND try_cast(substr(lpad(i.time_occ, 4, '0'), 1, 2) AS INTEGER) <= 23 AND try_cast(substr(lpad(i.time_occ, 4, '0'), 3, 2) AS INTEGER) <= 59) THEN CAST((try_cast(substr(lpad(i.time_occ, 4, '0'), 1, 2) AS INTEGER) - try_cast(substr(lpad(i.time_occ, 4, '0'), 1, 2) AS INTEGER) % 2) AS VARCHAR) || '-' || CAST((try_cast(substr(lpad(i.time_occ, 4, '0'), 1, 2) AS INTEGER) - try_cast(substr(lpad(i.time_occ, 4, '0'), 1, 2) AS INTEGER) % 2) + 2 AS VARCHAR) END AS time_slot
FROM (SELECT DISTINCT dr_no, date_rptd, date_occ, time_occ, area, area_name, rpt_dist_no, part_1_2, crm_cd, crm_cd_desc, mocodes, vict_age, vict_sex, vict_descent, premis_cd, premis_desc, status, status_desc, crm_cd_1, crm_cd_2, crm_cd_3, crm_cd_4, lat, lon, weapon_used_cd, weapon_desc, cross_street, location FROM crime_staging) i LEFT JOIN (SELECT DISTINCT code, label FROM code_labels WHERE list_name = 'descent') dl ON dl.code = i.vict_descent
