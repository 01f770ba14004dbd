SELECT CAST(row_number() OVER (ORDER BY n DESC, area_name) AS INTEGER) AS rank, area_name, n FROM (
  SELECT area_name AS area_name, count(*) AS n FROM (SELECT DISTINCT dr_no, date_rptd, date_occ, time_occ, area, area_name, rpt_dist_no, part_1_2, crm_cd, crm_cd_desc, mocodes, vict_age, vict_sex, vict_descent, premis_cd, premis_desc, status, status_desc, crm_cd_1, crm_cd_2, crm_cd_3, crm_cd_4, lat, lon, weapon_used_cd, weapon_desc, cross_street, location FROM crime_staging) i WHERE TRUE GROUP BY 1
) c WHERE area_name IS NOT NULL QUALIFY rank <= 10
