WITH cur AS (SELECT concept_set_name, concept_id FROM concept_set_members WHERE is_most_recent_version)
SELECT DISTINCT person_id, measurement_date AS event_date, 'lab' AS event_kind
FROM measurement
WHERE measurement_date IS NOT NULL
  AND measurement_concept_id IN (SELECT concept_id FROM cur WHERE concept_set_name = 'sars2_pcr_antigen_tests')
  AND value_as_concept_id IN (SELECT concept_id FROM cur WHERE concept_set_name = 'lab_result_positive')
  AND person_id IN (SELECT person_id FROM person)
UNION
SELECT DISTINCT person_id, condition_start_date, 'diagnosis'
FROM condition_occurrence
WHERE condition_start_date IS NOT NULL
  AND condition_concept_id IN (SELECT concept_id FROM cur WHERE concept_set_name = 'covid19_diagnosis_codes')
  AND person_id IN (SELECT person_id FROM person)
