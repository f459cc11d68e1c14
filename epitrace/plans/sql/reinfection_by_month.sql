WITH r AS (
  SELECT date_trunc('month', f.date)::DATE AS month,
         date_diff('day', c.COVID_first_poslab_or_diagnosis_date, f.date) AS days
  FROM ({first_reinfection}) f JOIN ({cohort}) c ON c.person_id = f.person_id)
SELECT month, count(*) AS reinfections,
       CAST(quantile_disc(days, 0.5) AS INTEGER) AS median_days_after_index
FROM r GROUP BY month
