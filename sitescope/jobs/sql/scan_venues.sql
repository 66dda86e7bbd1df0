WITH v AS (
  SELECT * REPLACE (
    CASE WHEN isnan(latitude) OR isinf(latitude) THEN NULL ELSE latitude END AS latitude,
    CASE WHEN isnan(longitude) OR isinf(longitude) THEN NULL ELSE longitude END AS longitude,
    CASE WHEN isnan(rating) OR isinf(rating) THEN NULL ELSE rating END AS rating)
  FROM venues
)
SELECT *, latitude IS NOT NULL AND longitude IS NOT NULL AS point_valid FROM v
