WITH counts AS (
  SELECT coalesce(__SelectedCity__, 'Unknown') AS city, count(*) AS venues
  FROM venues WHERE inside_any_city_bounds GROUP BY 1
), ranked AS (
  SELECT *, CAST(row_number() OVER (ORDER BY venues DESC, city) AS INT) AS rank,
    regexp_replace(regexp_replace(lower(regexp_replace(city, '^\s+|\s+$', '', 'g')),
                   '[^a-z0-9]+', '_', 'g'), '^_+|_+$', '', 'g') AS f
  FROM counts
)
SELECT city, venues, rank,
  CASE WHEN rank <= 25 THEN 'city_' || CASE WHEN f = '' THEN 'unknown' ELSE f END ELSE 'city_other' END
    AS flag_column
FROM ranked
