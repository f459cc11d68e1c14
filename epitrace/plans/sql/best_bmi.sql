SELECT person_id, date,
       CASE WHEN BMI > 0 THEN BMI ELSE WEIGHT / nullif(HEIGHT * HEIGHT, 0) END AS bmi_overall
FROM ({pivot_measurements})
