SELECT DISTINCT (
  SELECT string_agg(upper(w[1]) || lower(w[2:]), ' ')
  FROM (SELECT unnest(string_split(replace(regexp_replace(regexp_replace(regexp_replace(
    source_file, '^grid_concepts_', ''), '\.parquet$', ''), '_part[0-9]+$', ''), '_', ' '), ' ')) AS w)
) AS city
FROM grid_concepts
