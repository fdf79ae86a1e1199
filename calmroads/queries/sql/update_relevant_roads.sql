WITH $snapshot, $merged, $resolved, features AS (FROM resolved WHERE is_line), $metric, $roads, $road_outcomes
SELECT * FROM road_outcomes
