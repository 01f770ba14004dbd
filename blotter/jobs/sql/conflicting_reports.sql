SELECT dr_no, CAST(count(*) AS INTEGER) AS versions,
  list_sort(list_filter([CASE WHEN count(DISTINCT date_rptd) + max(CASE WHEN date_rptd IS NULL THEN 1 ELSE 0 END) > 1 THEN 'date_rptd' END, CASE WHEN count(DISTINCT date_occ) + max(CASE WHEN date_occ IS NULL THEN 1 ELSE 0 END) > 1 THEN 'date_occ' END, CASE WHEN count(DISTINCT time_occ) + max(CASE WHEN time_occ IS NULL THEN 1 ELSE 0 END) > 1 THEN 'time_occ' END, CASE WHEN count(DISTINCT area) + max(CASE WHEN area IS NULL THEN 1 ELSE 0 END) > 1 THEN 'area' END, CASE WHEN count(DISTINCT area_name) + max(CASE WHEN area_name IS NULL THEN 1 ELSE 0 END) > 1 THEN 'area_name' END, CASE WHEN count(DISTINCT rpt_dist_no) + max(CASE WHEN rpt_dist_no IS NULL THEN 1 ELSE 0 END) > 1 THEN 'rpt_dist_no' END, CASE WHEN count(DISTINCT part_1_2) + max(CASE WHEN part_1_2 IS NULL THEN 1 ELSE 0 END) > 1 THEN 'part_1_2' END, CASE WHEN count(DISTINCT crm_cd) + max(CASE WHEN crm_cd IS NULL THEN 1 ELSE 0 END) > 1 THEN 'crm_cd' END, CASE WHEN count(DISTINCT crm_cd_desc) + max(CASE WHEN crm_cd_desc IS NULL THEN 1 ELSE 0 END) > 1 THEN 'crm_cd_desc' END, CASE WHEN count(DISTINCT mocodes) + max(CASE WHEN mocodes IS NULL THEN 1 ELSE 0 END) > 1 THEN 'mocodes' END, CASE WHEN count(DISTINCT vict_age) + max(CASE WHEN vict_age IS NULL THEN 1 ELSE 0 END) > 1 THEN 'vict_age' END, CASE WHEN count(DISTINCT vict_sex) + max(CASE WHEN vict_sex IS NULL THEN 1 ELSE 0 END) > 1 THEN 'vict_sex' END, CASE WHEN count(DISTINCT vict_descent) + max(CASE WHEN vict_descent IS NULL THEN 1 ELSE 0 END) > 1 THEN 'vict_descent' END, CASE WHEN count(DISTINCT premis_cd) + max(CASE WHEN premis_cd IS NULL THEN 1 ELSE 0 END) > 1 THEN 'premis_cd' END, CASE WHEN count(DISTINCT premis_desc) + max(CASE WHEN premis_desc IS NULL THEN 1 ELSE 0 END) > 1 THEN 'premis_desc' END, CASE WHEN count(DISTINCT status) + max(CASE WHEN status IS NULL THEN 1 ELSE 0 END) > 1 THEN 'status' END, CASE WHEN count(DISTINCT status_desc) + max(CASE WHEN status_desc IS NULL THEN 1 ELSE 0 END) > 1 THEN 'status_desc' END, CASE WHEN count(DISTINCT crm_cd_1) + max(CASE WHEN crm_cd_1 IS NULL THEN 1 ELSE 0 END) > 1 THEN 'crm_cd_1' END, CASE WHEN count(DISTINCT crm_cd_2) + max(CASE WHEN crm_cd_2 IS NULL THEN 1 ELSE 0 END) > 1 THEN 'crm_cd_2' END, CASE WHEN count(DISTINCT crm_cd_3) + max(CASE WHEN crm_cd_3 IS NULL THEN 1 ELSE 0 END) > 1 THEN 'crm_cd_3' END, CASE WHEN count(DISTINCT crm_cd_4) + max(CASE WHEN crm_cd_4 IS NULL THEN 1 ELSE 0 END) > 1 THEN 'crm_cd_4' END, CASE WHEN count(DISTINCT lat) + max(CASE WHEN lat IS NULL THEN 1 ELSE 0 END) > 1 THEN 'lat' END, CASE WHEN count(DISTINCT lon) + max(CASE WHEN lon IS NULL THEN 1 ELSE 0 END) > 1 THEN 'lon' END, CASE WHEN count(DISTINCT weapon_used_cd) + max(CASE WHEN weapon_used_cd IS NULL THEN 1 ELSE 0 END) > 1 THEN 'weapon_used_cd' END, CASE WHEN count(DISTINCT weapon_desc) + max(CASE WHEN weapon_desc IS NULL THEN 1 ELSE 0 END) > 1 THEN 'weapon_desc' END, CASE WHEN count(DISTINCT cross_street) + max(CASE WHEN cross_street IS NULL THEN 1 ELSE 0 END) > 1 THEN 'cross_street' END, CASE WHEN count(DISTINCT location) + max(CASE WHEN location IS NULL THEN 1 ELSE 0 END) > 1 THEN 'location' END], lambda x: x IS NOT NULL)) AS columns
FROM (SELECT DISTINCT dr_no, date_rptd, date_occ, time_occ, area, area_name, rpt_dist_no, part_1_2, crm_cd, crm_cd_desc, mocodes, vict_age, vict_sex, vict_descent, premis_cd, premis_desc, status, status_desc, crm_cd_1, crm_cd_2, crm_cd_3, crm_cd_4, lat, lon, weapon_used_cd, weapon_desc, cross_street, location FROM crime_staging) WHERE dr_no IS NOT NULL GROUP BY dr_no HAVING count(*) >= 2
