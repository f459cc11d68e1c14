SELECT person_id, date, indicator_prefix, max(is_positive) AS is_positive, max(is_negative) AS is_negative
FROM ({classify_results})
GROUP BY person_id, date, indicator_prefix
