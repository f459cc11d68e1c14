WITH c AS ({cohort}),
f AS ({day_facts}),
v AS ({distinct_encounters}),
e AS (SELECT DISTINCT * FROM episodes),
setting AS (SELECT index_event, window_days
            FROM (VALUES ('earliest'), ('lab'), ('diagnosis')) a(index_event), (VALUES (30), (60), (90)) b(window_days)),
p AS (SELECT * FROM (
        SELECT s.*, c.person_id, c.date_of_birth,
               CASE index_event WHEN 'lab' THEN COVID_first_PCR_or_AG_lab_positive
                                WHEN 'diagnosis' THEN COVID_first_diagnosis_date
                                ELSE COVID_first_poslab_or_diagnosis_date END AS i
        FROM c, setting s) WHERE i IS NOT NULL),
d AS (SELECT p.index_event, p.window_days, p.person_id,
        max(CASE WHEN f.COVID_patient_death = 1 AND f.date > p.i AND f.date < p.i + p.window_days THEN 1 ELSE 0 END) AS dead,
        max(CASE WHEN f.had_vaccine_administered = 1 AND f.date <= p.i THEN 1 ELSE 0 END) AS dosed,
        max(CASE WHEN f.PCR_AG_Pos = 1 AND f.date > p.i + p.window_days THEN 1 ELSE 0 END) AS again,
        max(CASE WHEN during_first_strong_COVID_hospitalization = 1 AND (LL_ECMO = 1 OR LL_IMV = 1) THEN 1 ELSE 0 END) AS vs,
        max(CASE WHEN during_first_weak_COVID_hospitalization = 1 AND (LL_ECMO = 1 OR LL_IMV = 1) THEN 1 ELSE 0 END) AS vw
      FROM p LEFT JOIN f ON f.person_id = p.person_id GROUP BY ALL),
n AS (SELECT p.index_event, p.window_days, p.person_id, count(*) AS visits
      FROM p JOIN v ON v.person_id = p.person_id AND v.visit_start_date < p.i GROUP BY ALL),
r AS (SELECT p.*, d.dosed, d.again, coalesce(n.visits, 0) AS visits,
        year(i) - year(date_of_birth)
          - CASE WHEN month(i) < month(date_of_birth) THEN 1
                 WHEN month(i) = month(date_of_birth) AND day(i) < day(date_of_birth)
                      AND NOT (i = last_day(i) AND date_of_birth = last_day(date_of_birth)) THEN 1
                 ELSE 0 END AS age,
        CASE WHEN d.dead = 1 THEN 'Death_within_n_days_after_COVID_index'
             WHEN d.vs = 1 THEN 'Severe_ECMO_IMV_in_Hosp_around_strong_signal_COVID_index'
             WHEN e.first_strong_COVID_hospitalization_start_date IS NOT NULL THEN 'Moderate_Hosp_around_strong_signal_COVID_index'
             WHEN e.first_strong_COVID_ED_only_start_date IS NOT NULL THEN 'Mild_ED_around_strong_signal_COVID_index'
             WHEN d.vw = 1 THEN 'Severe_ECMO_IMV_in_Hosp_around_weak_signal_COVID_index'
             WHEN e.first_weak_COVID_hospitalization_start_date IS NOT NULL THEN 'Moderate_Hosp_around_weak_signal_COVID_index'
             WHEN e.first_weak_COVID_ED_only_start_date IS NOT NULL THEN 'Mild_ED_around_weak_signal_COVID_index'
             ELSE 'Mild_No_ED_or_Hosp_around_COVID_index' END AS Severity_Type
      FROM p JOIN d USING (index_event, window_days, person_id) LEFT JOIN n USING (index_event, window_days, person_id)
      LEFT JOIN e ON e.person_id = p.person_id)
SELECT index_event, CAST(window_days AS INTEGER) AS window_days, Severity_Type, count(*) AS patients,
       avg(age) AS mean_age, CAST(sum(visits) AS BIGINT) AS visits_before,
       CAST(sum(dosed) AS BIGINT) AS vaccinated_before, CAST(sum(again) AS BIGINT) AS reinfected
FROM r GROUP BY ALL
