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
, filled AS (SELECT m.city, m.place_id, m.month, coalesce(r.n, 0) AS reviews_m, r.a AS avg_rating_m,
       r.s AS rating_std_m
FROM months m LEFT JOIN roll r USING (city, place_id, month))
SELECT *,
  lag(reviews_m) OVER w AS reviews_m_lag1,
  lag(avg_rating_m) OVER w AS avg_rating_lag1,
  CAST(row_number() OVER w - 1 AS INT) AS t_since_first,
  sum(reviews_m) OVER (w ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS reviews_m_trailing3,
  sum(reviews_m) OVER (w ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING) AS reviews_m_trailing6,
  avg(avg_rating_m) OVER (w ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS avg_rating_trailing3,
  lead(reviews_m) OVER w AS next_reviews,
  ln(1 + lead(reviews_m) OVER w) AS next_log_reviews,
  CAST(12 * year(month) + month(month) AS INT) AS month_idx,
  CAST(month(month) AS INT) AS month_of_year,
  sin(2 * pi() * month(month) / 12) AS month_sin,
  cos(2 * pi() * month(month) / 12) AS month_cos,
  CAST(month BETWEEN DATE '2020-03-01' AND DATE '2021-12-31' AS INT) AS is_covid_month
FROM filled
WINDOW w AS (PARTITION BY city, place_id ORDER BY month)
