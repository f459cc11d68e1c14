WITH s AS (
  SELECT DISTINCT person_id, macrovisit_start_date AS st, macrovisit_end_date AS en
  FROM visits WHERE macrovisit_start_date IS NOT NULL AND macrovisit_end_date IS NOT NULL),
m AS (
  SELECT *, max(en) OVER (PARTITION BY person_id ORDER BY st, en
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
  FROM s),
g AS (
  SELECT *, sum(CASE WHEN reach IS NULL OR st > reach THEN 1 ELSE 0 END)
              OVER (PARTITION BY person_id ORDER BY st, en ROWS UNBOUNDED PRECEDING) AS grp
  FROM m)
SELECT person_id, min(st) AS period_start, max(en) AS period_end, count(*) AS stays
FROM g GROUP BY person_id, grp
