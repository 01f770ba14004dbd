WITH p AS (SELECT area, rpt_dist_no, lower(trim(regexp_replace(location, ' +', ' ', 'g'))) AS place, lat, lon
  FROM (SELECT DISTINCT * EXCLUDE (id, _c0) FROM crime_staging) WHERE lat <> 0 AND lon <> 0),
a AS (SELECT area, place, count(*) AS n, median(lat) AS lat, median(lon) AS lon FROM p GROUP BY ALL),
b AS (SELECT rpt_dist_no, count(*) AS n, median(lat) AS lat, median(lon) AS lon FROM p GROUP BY ALL),
c AS (SELECT area, count(*) AS n, median(lat) AS lat, median(lon) AS lon FROM p GROUP BY ALL)
SELECT s.id, CASE WHEN a.n > 0 THEN 'address' WHEN b.n > 0 THEN 'district' WHEN c.n > 0 THEN 'area' ELSE 'none' END AS level,
  coalesce(a.n, b.n, c.n, 0) AS n_known, coalesce(a.lat, b.lat, c.lat) AS lat, coalesce(a.lon, b.lon, c.lon) AS lon
FROM crime_staging s
LEFT JOIN a ON a.area = s.area AND a.place = lower(trim(regexp_replace(s.location, ' +', ' ', 'g')))
LEFT JOIN b ON b.rpt_dist_no = s.rpt_dist_no
LEFT JOIN c ON c.area = s.area
WHERE NOT coalesce(s.lat <> 0 AND s.lon <> 0, false)
