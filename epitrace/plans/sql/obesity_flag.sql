WITH b AS ({best_bmi}),
r AS (SELECT lower_bound, upper_bound FROM ({concept_registry}) WHERE indicator_prefix = 'BMI'),
x AS (SELECT person_id, date,
             CASE WHEN bmi_overall BETWEEN (SELECT lower_bound FROM r) AND (SELECT upper_bound FROM r)
                  THEN round(bmi_overall) END AS BMI_rounded
      FROM b)
SELECT person_id, date, BMI_rounded,
       CASE WHEN BMI_rounded >= 30 THEN 1 WHEN BMI_rounded IS NOT NULL THEN 0 END AS OBESITY
FROM x
