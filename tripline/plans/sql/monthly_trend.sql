WITH m AS (
  SELECT CAST(date_trunc('month', pickup_ts) AS DATE) AS month, count(*) AS trips,
    CAST(sum(duration_min) * 100 AS HUGEINT) AS s, CAST(count(duration_min) AS HUGEINT) AS n
  FROM clean_trips GROUP BY 1
), w AS (
  SELECT *,
    lag(s, 1) OVER o AS s1, lag(n, 1) OVER o AS n1,
    lag(s, 2) OVER o AS s2, lag(n, 2) OVER o AS n2
  FROM m WINDOW o AS (ORDER BY month)
), f AS (
  SELECT month, trips, s, n,
    -- moving average x100 as p / q: mean of this and up to two earlier months
    CASE WHEN s2 IS NOT NULL THEN s * n1 * n2 + s1 * n * n2 + s2 * n * n1
         WHEN s1 IS NOT NULL THEN s * n1 + s1 * n ELSE s END AS mp,
    CASE WHEN s2 IS NOT NULL THEN 3 * n * n1 * n2
         WHEN s1 IS NOT NULL THEN 2 * n * n1 ELSE n END AS mq,
    CASE WHEN s1 IS NOT NULL THEN s * n1 - s1 * n END AS cp,
    CASE WHEN s1 IS NOT NULL THEN n * n1 END AS cq
  FROM w
)
SELECT month, trips,
  CAST(sign(s) * ((2 * abs(s) + n) // (2 * n)) * 0.01 AS DECIMAL(10,2)) AS avg_duration_min,
  CAST(sign(mp) * ((2 * abs(mp) + mq) // (2 * mq)) * 0.01 AS DECIMAL(10,2)) AS moving_avg_3mo,
  CAST(sign(cp) * ((2 * abs(cp) + cq) // (2 * cq)) * 0.01 AS DECIMAL(10,2)) AS mom_change
FROM f ORDER BY month
