WITH r AS (SELECT month(date_occ) + 12 * year(date_occ) AS m, month(date_rptd) + 12 * year(date_rptd) AS r FROM (SELECT DISTINCT * EXCLUDE (id, _c0) FROM crime_staging) WHERE date_rptd >= date_occ),
ends AS (SELECT min(r) AS lo, max(r) - 1 AS hi FROM r),
months AS (SELECT unnest(range(lo, hi + 1)) AS m, lo, hi FROM ends),
c AS (SELECT m, k, hi, lo, (SELECT count(*) FROM r WHERE r.m = x.m AND r.r - r.m <= k) AS n FROM (SELECT m, lo, hi, unnest(range(0, hi - m + 1)) AS k FROM months) x),
f AS (SELECT a.k, CASE WHEN sum(b.n) = 0 THEN 1.0 ELSE sum(a.n) / sum(b.n) END AS f FROM c a JOIN c b ON a.m = b.m AND a.k = b.k + 1 GROUP BY a.k)
SELECT make_date(CAST((m - 1) // 12 AS INT), CAST((m - 1) % 12 + 1 AS INT), 1) AS month_period, n AS known,
  n * coalesce((SELECT product(f) FROM f WHERE f.k > c.k), 1.0) AS expected
FROM c WHERE k = hi - m
