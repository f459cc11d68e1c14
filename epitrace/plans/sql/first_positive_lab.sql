SELECT person_id, COVID_first_PCR_or_AG_lab_positive FROM ({index_date})
WHERE COVID_first_PCR_or_AG_lab_positive IS NOT NULL
