WITH loc AS (SELECT DISTINCT locality FROM venues),
s AS (
  SELECT locality,
    regexp_replace(regexp_replace(lower(regexp_replace(locality, '^\s+|\s+$', '', 'g')),
                   '[^a-z0-9]+', '_', 'g'), '^_+|_+$', '', 'g') AS f,
    regexp_replace(regexp_replace(regexp_replace(lower(locality), '[^\pL\pN]', '_', 'g'),
                   '_{2,}', '_', 'g'), '^_+|_+$', '', 'g') AS training_slug,
    replace(lower(locality), ' ', '_') AS file_slug
  FROM loc
)
SELECT locality, CASE WHEN locality IS NULL OR f = '' THEN 'unknown' ELSE f END AS feature_slug,
       training_slug, file_slug
FROM s
