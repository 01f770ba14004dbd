SELECT vict_age, CASE WHEN vict_age IS NULL OR vict_age < 1 THEN 'Unknown' WHEN vict_age <= 12 THEN 'Child' WHEN vict_age <= 17 THEN 'Teenager' WHEN vict_age <= 64 THEN 'Adult' ELSE 'Old' END AS age_group FROM (SELECT DISTINCT vict_age FROM crime_staging)
