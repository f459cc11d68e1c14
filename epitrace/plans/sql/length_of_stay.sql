SELECT DISTINCT person_id,
  CAST(date_diff('day', first_strong_COVID_hospitalization_start_date,
                 first_strong_COVID_hospitalization_end_date) AS INTEGER) AS strong_COVID_hospitalization_length_of_stay
FROM episodes
