SELECT measurement_id, person_id, date, indicator_prefix,
  CASE WHEN harmonized_flag = 1
       THEN CASE WHEN harmonized_value_as_number BETWEEN lower_bound AND upper_bound
                 THEN harmonized_value_as_number END
       ELSE value_as_number END AS value,
  CASE WHEN harmonized_flag = 1 THEN harmonized_unit ELSE unit_concept_name END AS unit
FROM ({tag_measurements})
WHERE is_qual = 0
