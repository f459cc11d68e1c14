SELECT person_id, COVID_first_diagnosis_date FROM ({index_date})
WHERE COVID_first_diagnosis_date IS NOT NULL
