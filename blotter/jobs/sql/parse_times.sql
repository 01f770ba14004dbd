SELECT time_occ,
  CASE WHEN (coalesce(regexp_matches(time_occ, '^[0-9]{1,4}$'), false) AND try_cast(substr(lpad(time_occ, 4, '0'), 1, 2) AS INTEGER) <= 23 AND try_cast(substr(lpad(time_occ, 4, '0'), 3, 2) AS INTEGER) <= 59) THEN substr(lpad(time_occ, 4, '0'), 1, 2) || ':' || substr(lpad(time_occ, 4, '0'), 3, 2) END AS time_occurred,
  CASE WHEN (coalesce(regexp_matches(time_occ, '^[0-9]{1,4}$'), false) AND try_cast(substr(lpad(time_occ, 4, '0'), 1, 2) AS INTEGER) <= 23 AND try_cast(substr(lpad(time_occ, 4, '0'), 3, 2) AS INTEGER) <= 59) THEN try_cast(substr(lpad(time_occ, 4, '0'), 1, 2) AS INTEGER) END AS hour_occurred, CASE WHEN (coalesce(regexp_matches(time_occ, '^[0-9]{1,4}$'), false) AND try_cast(substr(lpad(time_occ, 4, '0'), 1, 2) AS INTEGER) <= 23 AND try_cast(substr(lpad(time_occ, 4, '0'), 3, 2) AS INTEGER) <= 59) THEN CAST((try_cast(substr(lpad(time_occ, 4, '0'), 1, 2) AS INTEGER) - try_cast(substr(lpad(time_occ, 4, '0'), 1, 2) AS INTEGER) % 2) AS VARCHAR) || '-' || CAST((try_cast(substr(lpad(time_occ, 4, '0'), 1, 2) AS INTEGER) - try_cast(substr(lpad(time_occ, 4, '0'), 1, 2) AS INTEGER) % 2) + 2 AS VARCHAR) END AS time_slot, CASE WHEN (coalesce(regexp_matches(time_occ, '^[0-9]{1,4}$'), false) AND try_cast(substr(lpad(time_occ, 4, '0'), 1, 2) AS INTEGER) <= 23 AND try_cast(substr(lpad(time_occ, 4, '0'), 3, 2) AS INTEGER) <= 59) THEN CAST((CASE WHEN try_cast(substr(lpad(time_occ, 4, '0'), 1, 2) AS INTEGER) % 2 = 1 AND try_cast(substr(lpad(time_occ, 4, '0'), 1, 2) AS INTEGER) < 23 AND try_cast(substr(lpad(time_occ, 4, '0'), 3, 2) AS INTEGER) >= 36 THEN (try_cast(substr(lpad(time_occ, 4, '0'), 1, 2) AS INTEGER) - try_cast(substr(lpad(time_occ, 4, '0'), 1, 2) AS INTEGER) % 2) + 2 ELSE (try_cast(substr(lpad(time_occ, 4, '0'), 1, 2) AS INTEGER) - try_cast(substr(lpad(time_occ, 4, '0'), 1, 2) AS INTEGER) % 2) END) AS VARCHAR) || '-' || CAST((CASE WHEN try_cast(substr(lpad(time_occ, 4, '0'), 1, 2) AS INTEGER) % 2 = 1 AND try_cast(substr(lpad(time_occ, 4, '0'), 1, 2) AS INTEGER) < 23 AND try_cast(substr(lpad(time_occ, 4, '0'), 3, 2) AS INTEGER) >= 36 THEN (try_cast(substr(lpad(time_occ, 4, '0'), 1, 2) AS INTEGER) - try_cast(substr(lpad(time_occ, 4, '0'), 1, 2) AS INTEGER) % 2) + 2 ELSE (try_cast(substr(lpad(time_occ, 4, '0'), 1, 2) AS INTEGER) - try_cast(substr(lpad(time_occ, 4, '0'), 1, 2) AS INTEGER) % 2) END) + 2 AS VARCHAR) END AS time_slot_etl
FROM (SELECT DISTINCT time_occ FROM crime_staging)
