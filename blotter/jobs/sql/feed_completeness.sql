WITH w AS (SELECT DISTINCT CAST(window_end AS DATE) AS window_end FROM feed_pages),
rec AS (SELECT DISTINCT CAST(window_end AS DATE) AS window_end, r.dr_no AS dr_no, r.date_rptd AS date_rptd, r.date_occ AS date_occ, r.time_occ AS time_occ, r.area AS area, r.area_name AS area_name, r.rpt_dist_no AS rpt_dist_no, r.part_1_2 AS part_1_2, r.crm_cd AS crm_cd, r.crm_cd_desc AS crm_cd_desc, r.mocodes AS mocodes, r.vict_age AS vict_age, r.vict_sex AS vict_sex, r.vict_descent AS vict_descent, r.premis_cd AS premis_cd, r.premis_desc AS premis_desc, r.status AS status, r.status_desc AS status_desc, r.crm_cd_1 AS crm_cd_1, r.crm_cd_2 AS crm_cd_2, r.crm_cd_3 AS crm_cd_3, r.crm_cd_4 AS crm_cd_4, r.lat AS lat, r.lon AS lon, r.weapon_used_cd AS weapon_used_cd, r.weapon_desc AS weapon_desc, r.cross_street AS cross_street, r.location AS location FROM (SELECT request_id, run_id, window_end, fetched_at, CAST(unnest(range(len(recs))) AS INTEGER) AS pos, unnest(recs) AS r
   FROM (SELECT *, json_transform(body, '[{"dr_no": "VARCHAR", "date_rptd": "VARCHAR", "date_occ": "VARCHAR", "time_occ": "VARCHAR", "area": "VARCHAR", "area_name": "VARCHAR", "rpt_dist_no": "VARCHAR", "part_1_2": "VARCHAR", "crm_cd": "VARCHAR", "crm_cd_desc": "VARCHAR", "mocodes": "VARCHAR", "vict_age": "VARCHAR", "vict_sex": "VARCHAR", "vict_descent": "VARCHAR", "premis_cd": "VARCHAR", "premis_desc": "VARCHAR", "status": "VARCHAR", "status_desc": "VARCHAR", "crm_cd_1": "VARCHAR", "crm_cd_2": "VARCHAR", "crm_cd_3": "VARCHAR", "crm_cd_4": "VARCHAR", "lat": "VARCHAR", "lon": "VARCHAR", "weapon_used_cd": "VARCHAR", "weapon_desc": "VARCHAR", "cross_street": "VARCHAR", "location": "VARCHAR"}]') AS recs FROM (SELECT * FROM feed_pages WHERE kind = 'data' AND status_code = 200 AND json_valid(body) AND json_type(body) = 'ARRAY' AND json_array_length(body) = len(list_filter(CAST(json_extract(body, '$[*]') AS JSON[]), lambda e: json_type(e) = 'OBJECT')))))),
got AS (SELECT window_end, count(*) AS received, count(DISTINCT dr_no) AS distinct_reports FROM rec GROUP BY 1)
SELECT w.window_end, a.announced, coalesce(got.received, 0) AS received, coalesce(got.distinct_reports, 0) AS distinct_reports,
  a.announced - coalesce(got.received, 0) AS shortfall, a.announced - coalesce(got.received, 0) <= 0 AS complete
FROM w LEFT JOIN (SELECT CAST(window_end AS DATE) AS window_end,
      arg_max(CAST(json_extract_string(body, '$[0].count') AS BIGINT), (fetched_at, request_id)) AS announced
   FROM feed_pages WHERE kind = 'count' AND (status_code = 200 AND json_valid(body) AND json_type(body) = 'ARRAY' AND json_array_length(body) = 1 AND coalesce(regexp_matches(json_extract_string(body, '$[0].count'), '^[0-9]+$'), false)) GROUP BY 1) a USING (window_end) LEFT JOIN got USING (window_end)
