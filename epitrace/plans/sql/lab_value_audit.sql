SELECT indicator_prefix, unit_concept_name, count(*) AS rows,
  count(*) FILTER (WHERE harmonized_flag = 1 AND harmonized_value_as_number BETWEEN lower_bound AND upper_bound)
    AS harmonized_in_bounds,
  count(*) FILTER (WHERE harmonized_flag = 1 AND harmonized_value_as_number IS NOT NULL
                   AND NOT coalesce(harmonized_value_as_number BETWEEN lower_bound AND upper_bound, false))
    AS harmonized_out_of_bounds,
  count(*) FILTER (WHERE harmonized_flag = 1 AND harmonized_value_as_number IS NULL) AS harmonized_missing,
  count(*) FILTER (WHERE harmonized_flag = 0) AS raw_only,
  min(value_as_number) AS min_raw, max(value_as_number) AS max_raw
FROM ({tag_measurements})
WHERE is_qual = 0
GROUP BY indicator_prefix, unit_concept_name
