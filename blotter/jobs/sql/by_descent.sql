SELECT CASE WHEN i.vict_descent IS NULL THEN 'Data Missing' ELSE coalesce(dl.label, i.vict_descent) END AS victim_descent, count(*) AS n FROM (SELECT DISTINCT dr_no, date_rptd, date_occ, time_occ, area, area_name, rpt_dist_no, part_1_2, crm_cd, crm_cd_desc, mocodes, vict_age, vict_sex, vict_descent, premis_cd, premis_desc, status, status_desc, crm_cd_1, crm_cd_2, crm_cd_3, crm_cd_4, lat, lon, weapon_used_cd, weapon_desc, cross_street, location FROM crime_staging) i LEFT JOIN (SELECT DISTINCT code, label FROM code_labels WHERE list_name = 'descent') dl ON dl.code = i.vict_descent GROUP BY 1
