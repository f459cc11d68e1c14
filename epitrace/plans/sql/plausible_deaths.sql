SELECT person_id, date, COVID_patient_death
FROM deaths
WHERE date IS NOT NULL AND date >= DATE '2018-01-01' AND date < data_extraction_date + 730
