SELECT i.vict_descent, CASE WHEN i.vict_descent IS NULL THEN 'Data Missing' ELSE coalesce(dl.label, i.vict_descent) END AS victim_descent FROM (SELECT DISTINCT vict_descent FROM crime_staging) i LEFT JOIN (SELECT DISTINCT code, label FROM code_labels WHERE list_name = 'descent') dl ON dl.code = i.vict_descent
