WITH v AS (
  SELECT dr_no, date_rptd, date_occ, time_occ, area, area_name, rpt_dist_no, part_1_2, crm_cd, crm_cd_desc, mocodes, vict_age, vict_sex, vict_descent, premis_cd, premis_desc, status, status_desc, crm_cd_1, crm_cd_2, crm_cd_3, crm_cd_4, lat, lon, weapon_used_cd, weapon_desc, cross_street, location, 0 AS src, TIMESTAMP '1900-01-01' AS f, CAST(-1 AS BIGINT) AS rq, id AS pos FROM crime_staging
  UNION ALL SELECT r.dr_no AS dr_no, try_cast(substr(r.date_rptd, 1, 10) AS DATE) AS date_rptd, try_cast(substr(r.date_occ, 1, 10) AS DATE) AS date_occ, r.time_occ AS time_occ, r.area AS area, r.area_name AS area_name, r.rpt_dist_no AS rpt_dist_no, try_cast(r.part_1_2 AS INTEGER) AS part_1_2, try_cast(r.crm_cd AS INTEGER) AS crm_cd, r.crm_cd_desc AS crm_cd_desc, r.mocodes AS mocodes, try_cast(r.vict_age AS INTEGER) AS vict_age, r.vict_sex AS vict_sex, r.vict_descent AS vict_descent, r.premis_cd AS premis_cd, r.premis_desc AS premis_desc, r.status AS status, r.status_desc AS status_desc, r.crm_cd_1 AS crm_cd_1, r.crm_cd_2 AS crm_cd_2, r.crm_cd_3 AS crm_cd_3, r.crm_cd_4 AS crm_cd_4, try_cast(r.lat AS DOUBLE) AS lat, try_cast(r.lon AS DOUBLE) AS lon, r.weapon_used_cd AS weapon_used_cd, r.weapon_desc AS weapon_desc, r.cross_street AS cross_street, r.location AS location, 1, fetched_at, request_id, pos FROM (SELECT request_id, run_id, window_end, fetched_at, CAST(unnest(range(len(recs))) AS INTEGER) AS pos, unnest(recs) AS r
   FROM (SELECT *, json_transform(body, '[{"dr_no": "VARCHAR", "date_rptd": "VARCHAR", "date_occ": "VARCHAR", "time_occ": "VARCHAR", "area": "VARCHAR", "area_name": "VARCHAR", "rpt_dist_no": "VARCHAR", "part_1_2": "VARCHAR", "crm_cd": "VARCHAR", "crm_cd_desc": "VARCHAR", "mocodes": "VARCHAR", "vict_age": "VARCHAR", "vict_sex": "VARCHAR", "vict_descent": "VARCHAR", "premis_cd": "VARCHAR", "premis_desc": "VARCHAR", "status": "VARCHAR", "status_desc": "VARCHAR", "crm_cd_1": "VARCHAR", "crm_cd_2": "VARCHAR", "crm_cd_3": "VARCHAR", "crm_cd_4": "VARCHAR", "lat": "VARCHAR", "lon": "VARCHAR", "weapon_used_cd": "VARCHAR", "weapon_desc": "VARCHAR", "cross_street": "VARCHAR", "location": "VARCHAR"}]') AS recs FROM (SELECT * FROM feed_pages WHERE kind = 'data' AND status_code = 200 AND json_valid(body) AND json_type(body) = 'ARRAY' AND json_array_length(body) = len(list_filter(CAST(json_extract(body, '$[*]') AS JSON[]), lambda e: json_type(e) = 'OBJECT'))))))
SELECT dr_no, date_rptd, date_occ, time_occ, area, area_name, rpt_dist_no, part_1_2, crm_cd, crm_cd_desc, mocodes, vict_age, vict_sex, vict_descent, premis_cd, premis_desc, status, status_desc, crm_cd_1, crm_cd_2, crm_cd_3, crm_cd_4, lat, lon, weapon_used_cd, weapon_desc, cross_street, location FROM v WHERE dr_no IS NOT NULL QUALIFY row_number() OVER (PARTITION BY dr_no ORDER BY src DESC, f DESC, rq DESC, pos DESC) = 1
