WITH idx AS ({index_date}),
people AS (SELECT DISTINCT * FROM person),
groups AS ({race_ethnicity_group}),
base AS (
  SELECT i.*, p.year_of_birth, p.month_of_birth, p.day_of_birth, p.gender_concept_name AS sex,
         l.city, l.state, l.postal_code, l.county, g.race, g.race_ethnicity, p.data_partner_id,
         m.data_extraction_date, m.cdm_name, m.cdm_version, m.shift_date_yn,
         CASE WHEN m.max_num_shift_days = '' THEN '0'
              ELSE regexp_replace(lower(m.max_num_shift_days), 'na', '0', 'g') END AS max_num_shift_days
  FROM idx i
  JOIN people p ON p.person_id = i.person_id
  JOIN groups g ON g.person_id = i.person_id
  LEFT JOIN ({dedupe_locations}) l ON l.location_id = p.location_id
  JOIN ({latest_manifest}) m ON m.data_partner_id = p.data_partner_id),
shift AS (SELECT coalesce(max(TRY_CAST(trim(max_num_shift_days) AS INTEGER)), 0) AS s FROM base),
born AS (
  SELECT b.*,
    CASE WHEN year_of_birth IS NULL THEN NULL
         ELSE TRY_CAST(printf('%04d-%02d-%02d', year_of_birth,
                CASE WHEN month_of_birth IS NULL OR month_of_birth = 0 THEN 7 ELSE month_of_birth END,
                CASE WHEN day_of_birth IS NULL OR day_of_birth = 0 THEN 1 ELSE day_of_birth END) AS DATE)
    END AS raw_dob
  FROM base b),
dated AS (
  SELECT b.*,
    CASE WHEN raw_dob BETWEEN DATE '1902-01-01' AND DATE '2024-01-01' + (SELECT s FROM shift) THEN raw_dob END
      AS date_of_birth
  FROM born b),
offsets AS (
  SELECT e.person_id, e.visit_start_date,
         date_diff('day', e.visit_start_date, d.COVID_first_poslab_or_diagnosis_date) AS off
  FROM ({distinct_encounters}) e JOIN dated d ON d.person_id = e.person_id),
metrics AS (
  SELECT person_id,
    CAST(sum(CASE WHEN off > 0 THEN 1 END) AS BIGINT) AS number_of_visits_before_covid,
    CAST(date_diff('day', min(CASE WHEN off >= 0 THEN visit_start_date END),
                          max(CASE WHEN off >= 0 THEN visit_start_date END)) AS INTEGER)
      AS observation_period_before_covid,
    CAST(sum(CASE WHEN off < 0 THEN 1 END) AS BIGINT) AS number_of_visits_post_covid,
    CAST(date_diff('day', min(CASE WHEN off <= 0 THEN visit_start_date END),
                          max(CASE WHEN off <= 0 THEN visit_start_date END)) AS INTEGER)
      AS observation_period_post_covid
  FROM offsets GROUP BY person_id)
SELECT d.person_id, d.COVID_first_PCR_or_AG_lab_positive, d.COVID_first_diagnosis_date,
  d.COVID_first_poslab_or_diagnosis_date,
  x.number_of_visits_before_covid, x.observation_period_before_covid,
  x.number_of_visits_post_covid, x.observation_period_post_covid,
  d.sex, d.city, d.state, d.postal_code, d.county,
  CAST(year(d.COVID_first_poslab_or_diagnosis_date) - year(d.date_of_birth)
    - CASE WHEN month(d.COVID_first_poslab_or_diagnosis_date) < month(d.date_of_birth) THEN 1
           WHEN month(d.COVID_first_poslab_or_diagnosis_date) = month(d.date_of_birth)
                AND day(d.COVID_first_poslab_or_diagnosis_date) < day(d.date_of_birth)
                AND NOT (d.COVID_first_poslab_or_diagnosis_date = last_day(d.COVID_first_poslab_or_diagnosis_date)
                         AND d.date_of_birth = last_day(d.date_of_birth)) THEN 1
           ELSE 0 END AS BIGINT) AS age_at_covid,
  d.date_of_birth, d.race, d.race_ethnicity, d.data_partner_id, d.data_extraction_date,
  d.cdm_name, d.cdm_version, d.shift_date_yn, d.max_num_shift_days
FROM dated d LEFT JOIN metrics x ON x.person_id = d.person_id
