SELECT request_id, CAST(window_end AS DATE) AS window_end, CAST(b AS INTEGER) AS page_no,
  CAST(CASE WHEN b = 0 THEN 0 ELSE b * 50000 - 5000 END AS BIGINT) AS page_offset, 60000 AS page_limit
FROM (SELECT request_id, window_end, unnest(range(0, CAST(floor(CAST(json_extract_string(body, '$[0].count') AS BIGINT) / 50000) AS BIGINT) + 1)) AS b
      FROM feed_pages WHERE kind = 'count' AND (status_code = 200 AND json_valid(body) AND json_type(body) = 'ARRAY' AND json_array_length(body) = 1 AND coalesce(regexp_matches(json_extract_string(body, '$[0].count'), '^[0-9]+$'), false)))
