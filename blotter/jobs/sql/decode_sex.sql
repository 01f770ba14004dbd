SELECT vict_sex, CASE WHEN vict_sex IS NULL THEN 'Data Missing' WHEN vict_sex = 'M' THEN 'Male' WHEN vict_sex = 'F' THEN 'Female' WHEN vict_sex IN ('X', 'H', '-') THEN 'Unknown' ELSE vict_sex END AS victim_gender, CASE WHEN vict_sex IS NULL THEN 'Unknown' WHEN vict_sex = 'M' THEN 'Male' WHEN vict_sex = 'F' THEN 'Female' WHEN vict_sex IN ('X', 'H') THEN 'Unknown' ELSE vict_sex END AS victim_gender_etl FROM (SELECT DISTINCT vict_sex FROM crime_staging)
