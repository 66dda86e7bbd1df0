, means AS (
  SELECT place_id, avg(rating) AS m FROM parsed
  WHERE review_ts IS NOT NULL AND rating IS NOT NULL GROUP BY place_id
), rows AS (
  SELECT v.rating AS t, m.m AS p
  FROM venues v JOIN means m ON m.place_id = v.id
  WHERE v.inside_any_city_bounds AND v.rating IS NOT NULL AND NOT isnan(v.rating)
)
SELECT count(*) AS n,
       CASE WHEN sum(pow(t - (SELECT avg(t) FROM rows), 2)) = 0 THEN NULL
            ELSE 1 - sum(pow(p - t, 2)) / sum(pow(t - (SELECT avg(t) FROM rows), 2)) END AS r2,
       avg(abs(p - t)) AS mae, sqrt(avg(pow(p - t, 2))) AS rmse
FROM rows
