SELECT person_id, number_of_visits_before_covid, number_of_visits_post_covid FROM ({cohort})
