SELECT city, place_id, CAST(date_trunc('month', review_ts) AS DATE) AS month,
       count(*) AS reviews_m, avg(rating) AS avg_rating_m, stddev_samp(rating) AS rating_std_m
FROM parsed
WHERE review_ts IS NOT NULL AND rating IS NOT NULL
GROUP BY ALL
