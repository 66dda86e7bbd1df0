WITH rows AS (
  SELECT id, __SelectedCity__ AS city,
         CASE WHEN isnan(rating) OR isinf(rating) THEN NULL ELSE rating END AS rating,
         user_rating_count
  FROM venues WHERE inside_any_city_bounds
), labelled AS (
  SELECT * FROM rows WHERE rating IS NOT NULL AND user_rating_count IS NOT NULL
), thresholds AS (
  SELECT city, quantile_cont(user_rating_count, 0.7) AS city_review_threshold
  FROM labelled WHERE city IS NOT NULL GROUP BY city
)
SELECT l.id, l.city, l.rating, l.user_rating_count, t.city_review_threshold,
       CAST(coalesce(l.rating >= 4.3 AND l.user_rating_count >= t.city_review_threshold, false) AS INT)
         AS success_class
FROM labelled l LEFT JOIN thresholds t USING (city)
