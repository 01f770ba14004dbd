WITH last AS (SELECT ds, arg_max(try_number, try_number) AS last_try, arg_max(state, try_number) AS last_state FROM run_log GROUP BY ds),
good AS (SELECT CAST(window_end AS DATE) AS ds, list_sort(list(DISTINCT page_no)) AS have FROM (SELECT * FROM feed_pages WHERE kind = 'data' AND status_code = 200 AND json_valid(body) AND json_type(body) = 'ARRAY' AND json_array_length(body) = len(list_filter(CAST(json_extract(body, '$[*]') AS JSON[]), lambda e: json_type(e) = 'OBJECT'))) GROUP BY 1)
SELECT l.ds, l.last_try, l.last_state, a.announced AS expected_records,
  CAST(floor(a.announced / 250) + 1 AS INTEGER) AS expected_pages, CAST(coalesce(len(good.have), 0) AS INTEGER) AS good_pages,
  CASE WHEN a.announced IS NOT NULL THEN list_filter(CAST(range(0, CAST(floor(a.announced / 250) + 1 AS BIGINT)) AS INTEGER[]),
       lambda p: NOT list_contains(coalesce(good.have, []), p)) END AS missing_pages
FROM last l LEFT JOIN (SELECT CAST(window_end AS DATE) AS window_end,
      arg_max(CAST(json_extract_string(body, '$[0].count') AS BIGINT), (fetched_at, request_id)) AS announced
   FROM feed_pages WHERE kind = 'count' AND (status_code = 200 AND json_valid(body) AND json_type(body) = 'ARRAY' AND json_array_length(body) = 1 AND coalesce(regexp_matches(json_extract_string(body, '$[0].count'), '^[0-9]+$'), false)) GROUP BY 1) a ON a.window_end = l.ds LEFT JOIN good ON good.ds = l.ds
WHERE l.last_state <> 'success'
