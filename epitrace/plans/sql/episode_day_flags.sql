SELECT person_id, date, during_first_strong_COVID_hospitalization, during_first_strong_COVID_ED_visit,
       during_first_weak_COVID_hospitalization, during_first_weak_COVID_ED_visit
FROM ({day_facts})
