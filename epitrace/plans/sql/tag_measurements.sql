SELECT m.measurement_id, m.person_id, m.measurement_date AS date, k.indicator_prefix, k.is_qual,
       k.harmonized_flag, k.lower_bound, k.upper_bound, m.value_as_concept_id, m.value_as_number,
       m.unit_concept_name, m.harmonized_value_as_number, u.harmonized_unit
FROM measurement m
JOIN ({lab_concept_map}) k ON k.concept_id = m.measurement_concept_id
LEFT JOIN (SELECT omop_unit_concept_id, min(omop_unit_concept_name) AS harmonized_unit
           FROM canonical_units GROUP BY omop_unit_concept_id) u
  ON u.omop_unit_concept_id = m.harmonized_unit_concept_id
WHERE m.measurement_date IS NOT NULL
  AND m.person_id IN (SELECT person_id FROM ({cohort}))
  AND (k.is_qual = 1 OR m.harmonized_value_as_number IS NOT NULL OR m.value_as_number IS NOT NULL)
