, rated AS (SELECT * FROM parsed WHERE rating IS NOT NULL),
active AS (
  SELECT city, place_id, count(*) AS total, max(review_ts) AS last_ts
  FROM rated GROUP BY ALL HAVING count(*) >= 10
), cutoffs AS (
  SELECT city, max(last_ts) - INTERVAL 365 DAY AS cutoff FROM active GROUP BY city
), sides AS (
  SELECT a.city, a.place_id,
    count_if(r.review_ts < c.cutoff AND NOT (r.review_ts BETWEEN TIMESTAMP '2020-03-01 00:00:00'
             AND TIMESTAMP '2021-12-31 00:00:00')) AS pre_n,
    count_if(r.review_ts >= c.cutoff) AS post_n,
    avg(r.rating) FILTER (WHERE r.review_ts >= c.cutoff) AS post_avg
  FROM active a JOIN cutoffs c USING (city) JOIN rated r ON r.city = a.city AND r.place_id = a.place_id
  GROUP BY a.city, a.place_id
), cohort AS (SELECT * FROM sides WHERE pre_n >= 3 AND post_n >= 3),
thr AS (SELECT city, quantile_cont(post_n, 0.7) AS threshold FROM cohort GROUP BY city)
SELECT c.city, c.place_id, c.post_n AS post_reviews_1y, ln(1 + c.post_n) AS post_log_reviews_1y,
       c.post_avg AS post_avg_rating_1y,
       CAST(coalesce(c.post_avg >= 4.3 AND c.post_n >= t.threshold, false) AS INT) AS recent_success_class,
       t.threshold
FROM cohort c JOIN thr t USING (city)
