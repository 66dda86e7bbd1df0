SELECT city, place_id, month, is_covid_month, next_log_reviews,
       CASE WHEN is_covid_month = 1 THEN 0.3 ELSE 1.0 END AS sample_weight
FROM ({lagged}) WHERE t_since_first >= 3 AND next_log_reviews IS NOT NULL
