SELECT review_id, place_id, city, review_ts, rating, scraped_at
FROM parsed
WHERE review_ts IS NOT NULL AND rating IS NOT NULL
