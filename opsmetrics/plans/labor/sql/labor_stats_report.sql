SELECT pay_date, label AS location_name, if(is_strict, midnight_events, events) AS target_events,
       NULL::DECIMAL(28, 2) AS labor_target, (target_events * target)::DECIMAL(38, 6) AS stats_hours
FROM (SELECT *, activity IN ('recovery', 'emergency', 'gastro') AS is_strict FROM $staffing_units)
WHERE NOT is_strict OR midnight_events IS NOT NULL
