WITH p AS (SELECT DISTINCT indicator_prefix FROM ({concept_registry})
           WHERE contains(domain, 'measurement') AND is_qual = 0),
u AS (SELECT indicator_prefix, list_sort(list(DISTINCT unit)) AS units
      FROM ({daily_top_value}) WHERE unit IS NOT NULL GROUP BY indicator_prefix)
SELECT p.indicator_prefix, coalesce(u.units, []) AS units
FROM p LEFT JOIN u ON u.indicator_prefix = p.indicator_prefix
