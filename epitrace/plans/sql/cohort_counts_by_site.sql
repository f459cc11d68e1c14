SELECT data_partner_id, count(*) AS patients,
  count(*) FILTER (WHERE COVID_first_PCR_or_AG_lab_positive IS NOT NULL AND COVID_first_diagnosis_date IS NULL) AS lab_only,
  count(*) FILTER (WHERE COVID_first_PCR_or_AG_lab_positive IS NULL AND COVID_first_diagnosis_date IS NOT NULL)
    AS diagnosis_only,
  count(*) FILTER (WHERE COVID_first_PCR_or_AG_lab_positive IS NOT NULL AND COVID_first_diagnosis_date IS NOT NULL)
    AS "both",
  min(COVID_first_poslab_or_diagnosis_date) AS first_index,
  max(COVID_first_poslab_or_diagnosis_date) AS last_index
FROM ({cohort})
GROUP BY data_partner_id
