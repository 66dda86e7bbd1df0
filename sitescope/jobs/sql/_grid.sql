-- Distinct grid rows with the city filled from the export file name.
WITH grid AS (
  SELECT DISTINCT grid_id, x_lv95, y_lv95, cuisine_slug, est_flag, price_level_num, concept_name,
    success_prob,
    coalesce(city, (SELECT string_agg(upper(w[1]) || lower(w[2:]), ' ')
                    FROM (SELECT unnest(string_split(replace(regexp_replace(
                      regexp_replace(source_file, '^grid_concepts_', ''), '_part.*$', ''), '_', ' '), ' '))
                      AS w))) AS city,
    source_file
  FROM grid_concepts
)
