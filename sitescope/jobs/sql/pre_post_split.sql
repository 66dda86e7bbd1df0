, rated AS (SELECT * FROM parsed WHERE rating IS NOT NULL),
active AS (
  SELECT city, place_id, count(*) AS total, max(review_ts) AS last_ts
  FROM rated GROUP BY ALL HAVING count(*) >= 10
), cutoffs AS (
  SELECT city, max(last_ts) - INTERVAL 365 DAY AS cutoff FROM active GROUP BY city
)
SELECT a.city, a.place_id, c.cutoff, a.total,
  count_if(r.review_ts < c.cutoff AND NOT (r.review_ts BETWEEN TIMESTAMP '2020-03-01 00:00:00'
           AND TIMESTAMP '2021-12-31 00:00:00')) AS pre_reviews,
  count_if(r.review_ts >= c.cutoff) AS post_reviews,
  count_if(r.review_ts < c.cutoff AND NOT (r.review_ts BETWEEN TIMESTAMP '2020-03-01 00:00:00'
           AND TIMESTAMP '2021-12-31 00:00:00')) >= 3 AND count_if(r.review_ts >= c.cutoff) >= 3
    AS in_cohort
FROM active a JOIN cutoffs c USING (city) JOIN rated r ON r.city = a.city AND r.place_id = a.place_id
GROUP BY a.city, a.place_id, c.cutoff, a.total
