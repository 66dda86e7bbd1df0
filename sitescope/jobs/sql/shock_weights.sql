SELECT place_id, count(*) AS reviews,
       count_if(review_ts BETWEEN TIMESTAMP '2020-03-01 00:00:00' AND TIMESTAMP '2021-12-31 00:00:00')
         / count(*) AS covid_share,
       greatest(0.2, 1 - 0.5 * count_if(review_ts BETWEEN TIMESTAMP '2020-03-01 00:00:00'
         AND TIMESTAMP '2021-12-31 00:00:00') / count(*)) AS weight
FROM parsed
WHERE rating IS NOT NULL
GROUP BY place_id
