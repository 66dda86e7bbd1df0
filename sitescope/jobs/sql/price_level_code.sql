SELECT id, price_level,
  CAST(CASE upper(price_level)
    WHEN 'PRICE_LEVEL_INEXPENSIVE' THEN 1 WHEN 'PRICE_LEVEL_MODERATE' THEN 2
    WHEN 'PRICE_LEVEL_EXPENSIVE' THEN 3 WHEN 'PRICE_LEVEL_VERY_EXPENSIVE' THEN 4 ELSE 0 END AS INT)
    AS price_level_num
FROM venues
