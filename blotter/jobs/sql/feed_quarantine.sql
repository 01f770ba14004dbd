SELECT request_id, run_id, kind, CAST(window_end AS DATE) AS window_end, page_no, status_code,
  CASE WHEN status_code <> 200 THEN 'http_status' ELSE 'invalid_json' END AS reason
FROM feed_pages WHERE status_code <> 200
   OR (kind = 'count' AND NOT (status_code = 200 AND json_valid(body) AND json_type(body) = 'ARRAY' AND json_array_length(body) = 1 AND coalesce(regexp_matches(json_extract_string(body, '$[0].count'), '^[0-9]+$'), false)))
   OR (kind <> 'count' AND request_id NOT IN (SELECT request_id FROM (SELECT * FROM feed_pages WHERE kind = 'data' AND status_code = 200 AND json_valid(body) AND json_type(body) = 'ARRAY' AND json_array_length(body) = len(list_filter(CAST(json_extract(body, '$[*]') AS JSON[]), lambda e: json_type(e) = 'OBJECT')))))
