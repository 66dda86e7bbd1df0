, roll AS (
  SELECT city, place_id, CAST(date_trunc('month', review_ts) AS DATE) AS month, count(*) AS n,
         avg(rating) AS a, stddev_samp(rating) AS s
  FROM parsed WHERE review_ts IS NOT NULL AND rating IS NOT NULL GROUP BY ALL
), span AS (
  SELECT city, place_id, min(month) AS lo, max(month) AS hi FROM roll GROUP BY ALL
), months AS (
  SELECT city, place_id, CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS month
  FROM span
)
SELECT m.city, m.place_id, m.month, coalesce(r.n, 0) AS reviews_m, r.a AS avg_rating_m,
       r.s AS rating_std_m
FROM months m LEFT JOIN roll r USING (city, place_id, month)
