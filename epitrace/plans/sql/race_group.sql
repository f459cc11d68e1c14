SELECT person_id, race FROM ({race_ethnicity_group})
