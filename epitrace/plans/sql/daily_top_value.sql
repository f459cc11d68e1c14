SELECT person_id, date, indicator_prefix, value, unit
FROM (SELECT *, row_number() OVER (PARTITION BY person_id, date, indicator_prefix
                                   ORDER BY value DESC NULLS LAST, unit DESC NULLS LAST) AS rn
      FROM ({select_value_and_unit}))
WHERE rn = 1
