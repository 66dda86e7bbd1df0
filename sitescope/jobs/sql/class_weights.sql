, weights AS (
  SELECT place_id,
    greatest(0.2, 1 - 0.5 * count_if(review_ts BETWEEN TIMESTAMP '2020-03-01 00:00:00'
      AND TIMESTAMP '2021-12-31 00:00:00') / count(*)) AS weight
  FROM parsed WHERE rating IS NOT NULL GROUP BY place_id
), rows AS (
  SELECT id, __SelectedCity__ AS city,
         CASE WHEN isnan(rating) OR isinf(rating) THEN NULL ELSE rating END AS rating, user_rating_count
  FROM venues WHERE inside_any_city_bounds
), labelled AS (
  SELECT * FROM rows WHERE rating IS NOT NULL AND user_rating_count IS NOT NULL
), thresholds AS (
  SELECT city, quantile_cont(user_rating_count, 0.7) AS t FROM labelled WHERE city IS NOT NULL GROUP BY city
), classes AS (
  SELECT l.id, CAST(coalesce(l.rating >= 4.3 AND l.user_rating_count >= t.t, false) AS INT) AS success_class
  FROM labelled l LEFT JOIN thresholds t USING (city)
), sizes AS (
  SELECT success_class, count(*) AS c, sum(count(*)) OVER () AS n FROM classes GROUP BY success_class
)
SELECT c.id, c.success_class, s.n / (2.0 * s.c) AS class_weight, coalesce(w.weight, 1.0) AS covid_weight,
       s.n / (2.0 * s.c) * coalesce(w.weight, 1.0) AS weight
FROM classes c JOIN sizes s USING (success_class) LEFT JOIN weights w ON w.place_id = c.id
