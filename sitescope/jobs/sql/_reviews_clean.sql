-- Reviews once per review_id (latest scrape), review time parsed to UTC, city from the file name.
WITH latest AS (
  SELECT * FROM reviews
  QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY scraped_at DESC) = 1
), parsed AS (
  SELECT review_id, place_id, scraped_at, review_date, source_file,
    CASE WHEN isnan(rating) OR isinf(rating) THEN NULL ELSE rating END AS rating,
    nullif(regexp_extract(source_file, '^reviews_(.+?)(?:_backfill)?\.csv$', 1), '') AS city,
    CAST(coalesce(
      try_strptime(regexp_replace(trim(review_date), 'Z$', '+00:00'), '%Y-%m-%dT%H:%M:%S%z'),
      try_strptime(trim(review_date), '%Y-%m-%d %H:%M:%S%z'),
      CAST(try_strptime(trim(review_date), '%Y-%m-%dT%H:%M:%S') AS TIMESTAMPTZ),
      CAST(try_strptime(trim(review_date), '%Y-%m-%d %H:%M:%S') AS TIMESTAMPTZ),
      CAST(try_strptime(trim(review_date), '%Y-%m-%d') AS TIMESTAMPTZ)) AS TIMESTAMP) AS review_ts
  FROM latest
)
