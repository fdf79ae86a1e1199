-- One row per feature and trigger branch.
trigger_branches AS (
    SELECT *, unnest([
        CASE WHEN amenity IN ('school', 'kindergarten', 'childcare', 'nursing_home', 'hospital')
                  OR leisure = 'playground' OR (amenity = 'social_facility' AND tags['social_facility:for'] = 'senior')
             THEN list_position(['polygon', 'point'], layer) END,
        CASE WHEN highway = 'crossing' AND 'zebra' IN (tags['crossing'], tags['crossing_ref'])
             THEN 2 + list_position(['point', 'line'], layer) END,
        CASE WHEN building IN ('residential', 'apartments', 'house', 'terrace')
             THEN 4 + list_position(['polygon', 'point'], layer) END
    ])::INT AS branch
    FROM measured
),
triggers AS (
    SELECT *, if(branch <= 4, 'social_facilities', 'noise_protection') AS trigger_type,
           if(branch <= 4, 50, 5)::DOUBLE AS radius_m
    FROM trigger_branches WHERE branch IS NOT NULL
)
