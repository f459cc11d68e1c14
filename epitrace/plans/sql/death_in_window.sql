SELECT person_id, date, death_within_specified_window_post_covid FROM ({day_facts})
