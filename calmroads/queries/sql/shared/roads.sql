-- Every line with the outcome of the class and speed rules, those of the four classes, and the eligible ones.
judged_lines AS (
    SELECT *, tags['maxspeed'] AS maxspeed,
           CASE WHEN highway IS NULL THEN 'not_a_road'
                WHEN highway NOT IN ('primary', 'secondary', 'tertiary', 'residential') THEN 'other_class'
                WHEN maxspeed IS NULL THEN 'untagged'
                WHEN maxspeed IN ('DE:zone:30', 'DE:zone:20', 'DE:zone:10', 'walk') THEN 'slow_code'
                WHEN regexp_full_match(maxspeed, '0*([12]?[0-9]|30)') THEN 'slow_number'
                WHEN regexp_full_match(maxspeed, '[0-9]+') THEN 'fast_number'
                ELSE 'unparsed' END AS outcome,
           outcome IN ('untagged', 'fast_number', 'unparsed') AS eligible
    FROM measured WHERE layer = 'line'
),
classed AS (SELECT * FROM judged_lines WHERE outcome NOT IN ('not_a_road', 'other_class')),
roads AS (SELECT * EXCLUDE (outcome) FROM judged_lines WHERE eligible)
