WITH c AS (
  SELECT CASE WHEN age_at_covid BETWEEN 0 AND 17 THEN '0-17'
              WHEN age_at_covid BETWEEN 18 AND 29 THEN '18-29'
              WHEN age_at_covid BETWEEN 30 AND 49 THEN '30-49'
              WHEN age_at_covid BETWEEN 50 AND 64 THEN '50-64'
              WHEN age_at_covid >= 65 THEN '65+'
              ELSE 'Unknown' END AS age_band,
         coalesce(sex, 'Unknown') AS sex, race_ethnicity
  FROM ({cohort})),
n AS (SELECT age_band, sex, race_ethnicity, count(*) AS patients FROM c GROUP BY ALL)
SELECT age_band, sex, race_ethnicity, patients, patients / sum(patients) OVER () AS share FROM n
