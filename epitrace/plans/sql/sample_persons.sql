SELECT DISTINCT person_id, year_of_birth, month_of_birth, day_of_birth, ethnicity_concept_name,
       race_concept_name, gender_concept_name AS sex, location_id, data_partner_id
FROM person
