SELECT * EXCLUDE (k, rk) FROM (
  SELECT *, coalesce(id, 'osm:' || osm_id) AS k,
    row_number() OVER (PARTITION BY coalesce(id, 'osm:' || osm_id)
      ORDER BY fetched_at DESC NULLS LAST, user_rating_count DESC NULLS LAST,
               CASE WHEN isnan(rating) THEN NULL ELSE rating END DESC NULLS LAST,
               id DESC NULLS LAST,
               display_name DESC NULLS LAST,
               formatted_address DESC NULLS LAST,
               latitude DESC NULLS LAST,
               longitude DESC NULLS LAST,
               rating DESC NULLS LAST,
               user_rating_count DESC NULLS LAST,
               types DESC NULLS LAST,
               price_level DESC NULLS LAST,
               primary_amenity DESC NULLS LAST,
               business_status DESC NULLS LAST,
               __SelectedCity__ DESC NULLS LAST,
               locality DESC NULLS LAST,
               postal_code DESC NULLS LAST,
               country_code DESC NULLS LAST,
               osm_id DESC NULLS LAST,
               google_maps_uri DESC NULLS LAST,
               weekday_descriptions DESC NULLS LAST,
               inside_any_city_bounds DESC NULLS LAST,
               closest_city DESC NULLS LAST,
               fetched_at DESC NULLS LAST) AS rk
  FROM venues WHERE id IS NOT NULL OR osm_id IS NOT NULL
) WHERE rk = 1
