WITH panel AS (
  SELECT city, place_id, month
  FROM ({lagged}) WHERE t_since_first >= 3 AND next_log_reviews IS NOT NULL AND is_covid_month = 0
), months AS (
  SELECT city, month, row_number() OVER (PARTITION BY city ORDER BY month DESC) AS r,
         count(*) OVER (PARTITION BY city) AS nm
  FROM (SELECT DISTINCT city, month FROM panel)
)
SELECT p.city, p.place_id, p.month, CASE WHEN m.r <= 6 THEN 'holdout' ELSE 'train' END AS split
FROM panel p JOIN months m USING (city, month) WHERE m.nm > 6
