SELECT poi_id, name, lower(coalesce(category_primary, '')) AS category,
  CASE WHEN isnan(centroid_lat) OR isinf(centroid_lat) THEN NULL ELSE centroid_lat END AS centroid_lat,
  CASE WHEN isnan(centroid_lon) OR isinf(centroid_lon) THEN NULL ELSE centroid_lon END AS centroid_lon
FROM pois
