SELECT site_id, name, lat, lon,
  CASE WHEN lat IS NULL OR lon IS NULL OR isnan(lat) OR isnan(lon) OR isinf(lat) OR isinf(lon)
       THEN 'missing'
       WHEN lat NOT BETWEEN -90 AND 90 OR lon NOT BETWEEN -180 AND 180 THEN 'out_of_range' END
    AS reason
FROM sites
