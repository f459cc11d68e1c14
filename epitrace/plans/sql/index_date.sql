WITH cur AS (SELECT concept_set_name, concept_id FROM concept_set_members WHERE is_most_recent_version),
known AS (SELECT DISTINCT person_id FROM person),
labs AS (
  SELECT person_id, min(measurement_date) AS d
  FROM measurement
  WHERE measurement_date IS NOT NULL
    AND measurement_concept_id IN (SELECT concept_id FROM cur WHERE concept_set_name = 'sars2_pcr_antigen_tests')
    AND value_as_concept_id IN (SELECT concept_id FROM cur WHERE concept_set_name = 'lab_result_positive')
    AND person_id IN (SELECT person_id FROM known)
  GROUP BY person_id),
dx AS (
  SELECT person_id, min(condition_start_date) AS d
  FROM condition_occurrence
  WHERE condition_start_date IS NOT NULL
    AND condition_concept_id IN (SELECT concept_id FROM cur WHERE concept_set_name = 'covid19_diagnosis_codes')
    AND person_id IN (SELECT person_id FROM known)
  GROUP BY person_id)
SELECT coalesce(l.person_id, x.person_id) AS person_id,
       l.d AS COVID_first_PCR_or_AG_lab_positive,
       x.d AS COVID_first_diagnosis_date,
       CASE WHEN l.d IS NULL THEN x.d WHEN x.d IS NULL THEN l.d WHEN l.d <= x.d THEN l.d ELSE x.d END
         AS COVID_first_poslab_or_diagnosis_date
FROM labs l FULL OUTER JOIN dx x ON l.person_id = x.person_id
