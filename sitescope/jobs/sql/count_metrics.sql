, counts AS (
  SELECT place_id, count(*) AS n FROM parsed
  WHERE review_ts IS NOT NULL AND rating IS NOT NULL GROUP BY place_id
), rows AS (
  SELECT ln(1 + v.user_rating_count) AS t, ln(1 + coalesce(c.n, 0)) AS p
  FROM venues v LEFT JOIN counts c ON c.place_id = v.id
  WHERE v.inside_any_city_bounds AND v.user_rating_count IS NOT NULL
)
SELECT count(*) AS n, sqrt(avg(pow(exp(p) - exp(t), 2))) AS rmse, avg(abs(exp(p) - exp(t))) AS mae
FROM rows
