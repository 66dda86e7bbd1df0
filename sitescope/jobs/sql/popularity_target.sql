SELECT id, user_rating_count, ln(1 + user_rating_count) AS label,
       coalesce(CASE WHEN isnan(rating) THEN NULL ELSE rating END, 0) AS rating,
       pow(coalesce(CASE WHEN isnan(rating) THEN NULL ELSE rating END, 0), 2) AS rating_sq,
       coalesce(CASE WHEN isnan(rating) THEN NULL ELSE rating END, 0) - 4 AS rating_centered
FROM venues
WHERE inside_any_city_bounds AND user_rating_count >= 3
