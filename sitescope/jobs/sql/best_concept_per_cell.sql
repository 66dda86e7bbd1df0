SELECT grid_id, centre.city AS city, centre.x AS x_lv95, centre.y AS y_lv95, best_concept, area_potential
FROM (SELECT grid_id, min({'x': x_lv95, 'y': y_lv95, 'city': city}) AS centre,
             arg_min(concept_name, (-success_prob, concept_name)) FILTER (WHERE success_prob IS NOT NULL)
               AS best_concept,
             max(success_prob) AS area_potential
      FROM grid GROUP BY grid_id)
