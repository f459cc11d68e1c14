SELECT person_id, age_at_covid FROM ({cohort})
