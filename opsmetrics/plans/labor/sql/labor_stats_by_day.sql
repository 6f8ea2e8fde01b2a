SELECT pay_date, label AS location_name, events AS target_events, NULL::DECIMAL(28, 2) AS labor_target,
       (events * target)::DECIMAL(38, 6) AS stats_hours
FROM $staffing_units
