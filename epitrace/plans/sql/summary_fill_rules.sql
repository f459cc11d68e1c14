WITH e AS (SELECT DISTINCT * FROM episodes)
SELECT c.person_id, c.number_of_visits_before_covid, coalesce(c.observation_period_before_covid, 0)
         AS observation_period_before_covid,
       c.number_of_visits_post_covid, coalesce(c.observation_period_post_covid, 0) AS observation_period_post_covid,
       c.age_at_covid,
       e.first_strong_COVID_hospitalization_start_date, e.first_strong_COVID_hospitalization_end_date,
       e.first_weak_COVID_hospitalization_start_date, e.first_weak_COVID_hospitalization_end_date,
       e.first_strong_COVID_ED_only_start_date, e.first_weak_COVID_ED_only_start_date,
       CAST(coalesce(date_diff('day', e.first_strong_COVID_hospitalization_start_date,
                               e.first_strong_COVID_hospitalization_end_date), 0) AS INTEGER)
         AS strong_COVID_hospitalization_length_of_stay,
       d.COVID_patient_death_indicator, d.death_within_specified_window_post_covid
FROM ({cohort}) c
LEFT JOIN e ON e.person_id = c.person_id
JOIN ({death_indicators}) d ON d.person_id = c.person_id
