WITH n AS (SELECT area, date_rptd AS d, count(DISTINCT dr_no) AS n FROM crime_staging WHERE area IS NOT NULL AND date_rptd IS NOT NULL AND dr_no IS NOT NULL GROUP BY ALL),
w AS (SELECT area, d, n, (SELECT CAST(coalesce(sum(b.n), 0) AS BIGINT) FROM n b WHERE b.area = a.area AND b.d BETWEEN a.d - 28 AND a.d - 1) AS s,
  (SELECT CAST(coalesce(sum(b.n * b.n), 0) AS BIGINT) FROM n b WHERE b.area = a.area AND b.d BETWEEN a.d - 28 AND a.d - 1) AS q,
  a.d - (SELECT min(d) FROM n b WHERE b.area = a.area) AS age FROM n a)
SELECT area, d AS report_date, n, s / 28 AS mean FROM w WHERE age >= 28 AND 28 * n > s AND (28 * n - s) * (28 * n - s) > 9 * (28 * q - s * s)
