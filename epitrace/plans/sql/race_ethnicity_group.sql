SELECT person_id, race,
       CASE WHEN ethnicity_concept_name = 'Hispanic or Latino' OR race_concept_name = 'Hispanic'
              THEN 'Hispanic or Latino Any Race'
            WHEN race = 'Unknown' THEN 'Unknown'
            ELSE race || ' Non-Hispanic' END AS race_ethnicity
FROM (
  SELECT DISTINCT person_id, race_concept_name, ethnicity_concept_name,
    CASE
      WHEN race_concept_name IN ('Hispanic') THEN 'Hispanic or Latino'
      WHEN race_concept_name IN ('Asian', 'Asian Indian', 'Bangladeshi', 'Bhutanese', 'Burmese', 'Cambodian',
        'Chinese', 'Filipino', 'Hmong', 'Indonesian', 'Japanese', 'Korean', 'Laotian', 'Malaysian', 'Maldivian',
        'Nepalese', 'Okinawan', 'Pakistani', 'Singaporean', 'Sri Lankan', 'Taiwanese', 'Thai', 'Vietnamese')
        THEN 'Asian'
      WHEN race_concept_name IN ('African', 'African American', 'Barbadian', 'Black', 'Black or African American',
        'Dominica Islander', 'Haitian', 'Jamaican', 'Madagascar', 'Trinidadian', 'West Indian')
        THEN 'Black or African American'
      WHEN race_concept_name IN ('White') THEN 'White'
      WHEN race_concept_name IN ('Melanesian', 'Micronesian', 'Native Hawaiian or Other Pacific Islander',
        'Other Pacific Islander', 'Polynesian') THEN 'Native Hawaiian or Other Pacific Islander'
      WHEN race_concept_name IN ('American Indian or Alaska Native') THEN 'American Indian or Alaska Native'
      WHEN race_concept_name IN ('More than one race', 'Multiple race', 'Multiple races', 'Other', 'Other Race')
        THEN 'Other'
      ELSE 'Unknown' END AS race
  FROM person)
