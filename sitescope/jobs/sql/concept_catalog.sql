SELECT city,
  list_sort(list_distinct(list(cuisine_slug) FILTER (WHERE cuisine_slug IS NOT NULL))) AS cuisines,
  list_sort(list_distinct(list(est_flag) FILTER (WHERE est_flag IS NOT NULL))) AS est_flags,
  list_sort(list_distinct(list(price_level_num) FILTER (WHERE price_level_num IS NOT NULL))) AS price_levels
FROM grid GROUP BY city
