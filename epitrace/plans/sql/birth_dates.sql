SELECT person_id, date_of_birth FROM ({cohort})
