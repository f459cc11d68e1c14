WITH s AS (SELECT c.data_partner_id, v.Severity_Type FROM ({severity}) v JOIN ({cohort}) c ON c.person_id = v.person_id),
n AS (SELECT data_partner_id, Severity_Type, count(*) AS patients FROM s GROUP BY ALL)
SELECT data_partner_id, Severity_Type, patients,
       patients / sum(patients) OVER (PARTITION BY data_partner_id) AS share
FROM n
