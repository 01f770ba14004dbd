SELECT DISTINCT t.dr_no, t.date_rptd, t.date_occ, t.time_occ, t.area, t.area_name, t.rpt_dist_no, t.part_1_2, t.crm_cd, t.crm_cd_desc, t.mocodes, t.vict_age, t.vict_sex, t.vict_descent, t.premis_cd, t.premis_desc, t.status, t.status_desc, t.crm_cd_1, t.crm_cd_2, t.crm_cd_3, t.crm_cd_4, t.lat, t.lon, t.weapon_used_cd, t.weapon_desc, t.cross_street, t.location FROM (SELECT window_end, r.dr_no AS dr_no, try_cast(substr(r.date_rptd, 1, 10) AS DATE) AS date_rptd, try_cast(substr(r.date_occ, 1, 10) AS DATE) AS date_occ, r.time_occ AS time_occ, r.area AS area, r.area_name AS area_name, r.rpt_dist_no AS rpt_dist_no, try_cast(r.part_1_2 AS INTEGER) AS part_1_2, try_cast(r.crm_cd AS INTEGER) AS crm_cd, r.crm_cd_desc AS crm_cd_desc, r.mocodes AS mocodes, try_cast(r.vict_age AS INTEGER) AS vict_age, r.vict_sex AS vict_sex, r.vict_descent AS vict_descent, r.premis_cd AS premis_cd, r.premis_desc AS premis_desc, r.status AS status, r.status_desc AS status_desc, r.crm_cd_1 AS crm_cd_1, r.crm_cd_2 AS crm_cd_2, r.crm_cd_3 AS crm_cd_3, r.crm_cd_4 AS crm_cd_4, try_cast(r.lat AS DOUBLE) AS lat, try_cast(r.lon AS DOUBLE) AS lon, r.weapon_used_cd AS weapon_used_cd, r.weapon_desc AS weapon_desc, r.cross_street AS cross_street, r.location AS location FROM (SELECT request_id, run_id, window_end, fetched_at, CAST(unnest(range(len(recs))) AS INTEGER) AS pos, unnest(recs) AS r
   FROM (SELECT *, json_transform(body, '[{"dr_no": "VARCHAR", "date_rptd": "VARCHAR", "date_occ": "VARCHAR", "time_occ": "VARCHAR", "area": "VARCHAR", "area_name": "VARCHAR", "rpt_dist_no": "VARCHAR", "part_1_2": "VARCHAR", "crm_cd": "VARCHAR", "crm_cd_desc": "VARCHAR", "mocodes": "VARCHAR", "vict_age": "VARCHAR", "vict_sex": "VARCHAR", "vict_descent": "VARCHAR", "premis_cd": "VARCHAR", "premis_desc": "VARCHAR", "status": "VARCHAR", "status_desc": "VARCHAR", "crm_cd_1": "VARCHAR", "crm_cd_2": "VARCHAR", "crm_cd_3": "VARCHAR", "crm_cd_4": "VARCHAR", "lat": "VARCHAR", "lon": "VARCHAR", "weapon_used_cd": "VARCHAR", "weapon_desc": "VARCHAR", "cross_street": "VARCHAR", "location": "VARCHAR"}]') AS recs FROM (SELECT * FROM feed_pages WHERE kind = 'data' AND status_code = 200 AND json_valid(body) AND json_type(body) = 'ARRAY' AND json_array_length(body) = len(list_filter(CAST(json_extract(body, '$[*]') AS JSON[]), lambda e: json_type(e) = 'OBJECT')))))) t
WHERE CAST(t.window_end AS DATE) = (SELECT max(CAST(window_end AS DATE)) FROM (SELECT * FROM feed_pages WHERE kind = 'data' AND status_code = 200 AND json_valid(body) AND json_type(body) = 'ARRAY' AND json_array_length(body) = len(list_filter(CAST(json_extract(body, '$[*]') AS JSON[]), lambda e: json_type(e) = 'OBJECT')))) AND NOT EXISTS (SELECT 1 FROM crime_staging s WHERE s.dr_no IS NOT DISTINCT FROM t.dr_no AND s.date_rptd IS NOT DISTINCT FROM t.date_rptd AND s.date_occ IS NOT DISTINCT FROM t.date_occ AND s.time_occ IS NOT DISTINCT FROM t.time_occ AND s.area IS NOT DISTINCT FROM t.area AND s.area_name IS NOT DISTINCT FROM t.area_name AND s.rpt_dist_no IS NOT DISTINCT FROM t.rpt_dist_no AND s.part_1_2 IS NOT DISTINCT FROM t.part_1_2 AND s.crm_cd IS NOT DISTINCT FROM t.crm_cd AND s.crm_cd_desc IS NOT DISTINCT FROM t.crm_cd_desc AND s.mocodes IS NOT DISTINCT FROM t.mocodes AND s.vict_age IS NOT DISTINCT FROM t.vict_age AND s.vict_sex IS NOT DISTINCT FROM t.vict_sex AND s.vict_descent IS NOT DISTINCT FROM t.vict_descent AND s.premis_cd IS NOT DISTINCT FROM t.premis_cd AND s.premis_desc IS NOT DISTINCT FROM t.premis_desc AND s.status IS NOT DISTINCT FROM t.status AND s.status_desc IS NOT DISTINCT FROM t.status_desc AND s.crm_cd_1 IS NOT DISTINCT FROM t.crm_cd_1 AND s.crm_cd_2 IS NOT DISTINCT FROM t.crm_cd_2 AND s.crm_cd_3 IS NOT DISTINCT FROM t.crm_cd_3 AND s.crm_cd_4 IS NOT DISTINCT FROM t.crm_cd_4 AND s.lat IS NOT DISTINCT FROM t.lat AND s.lon IS NOT DISTINCT FROM t.lon AND s.weapon_used_cd IS NOT DISTINCT FROM t.weapon_used_cd AND s.weapon_desc IS NOT DISTINCT FROM t.weapon_desc AND s.cross_street IS NOT DISTINCT FROM t.cross_street AND s.location IS NOT DISTINCT FROM t.location)
