WITH RECURSIVE c AS MATERIALIZED (SELECT person_id, COVID_first_poslab_or_diagnosis_date AS i FROM ({cohort})),
f AS MATERIALIZED (SELECT person_id, date, PCR_AG_Pos, had_vaccine_administered FROM ({day_facts})),
pos AS MATERIALIZED (SELECT DISTINCT person_id, date FROM f WHERE PCR_AG_Pos = 1),
found AS (
  SELECT person_id, 1 AS infection_number, i AS date, CAST(NULL AS DATE) AS before FROM c
  UNION ALL
  SELECT p.person_id, x.infection_number + 1, min(p.date), x.date
  FROM found x JOIN pos p ON p.person_id = x.person_id AND p.date > x.date + 60
  GROUP BY p.person_id, x.infection_number, x.date)
SELECT person_id, infection_number, date, CAST(date_diff('day', before, date) AS INTEGER) AS days_since_previous,
       (SELECT count(*) FROM f WHERE f.person_id = found.person_id AND f.had_vaccine_administered = 1
                                 AND f.date <= found.date) AS vaccine_doses_before
FROM found
