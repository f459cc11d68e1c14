SELECT person_id, date, during_macrovisit_hospitalization FROM ({day_facts})
