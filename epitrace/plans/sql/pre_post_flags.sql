SELECT person_id, date, pre_COVID, post_COVID FROM ({day_facts})
