SELECT person_id, observation_period_before_covid, observation_period_post_covid FROM ({cohort})
