SELECT * FROM (
  SELECT city, place_id, month, CAST(fold AS INT) AS fold,
    CASE WHEN i < n - (6 - fold) * b THEN 'train' WHEN i < n - (5 - fold) * b THEN 'validate' END AS role
  FROM (
    SELECT *, floor(n / 6) AS b FROM (
      SELECT city, place_id, month,
        row_number() OVER (PARTITION BY city ORDER BY month, place_id) - 1 AS i,
        count(*) OVER (PARTITION BY city) AS n
      FROM ({holdout}) WHERE split = 'train'))
  CROSS JOIN (SELECT unnest([1, 2, 3, 4, 5]) AS fold)
  WHERE b > 0
) WHERE role IS NOT NULL
