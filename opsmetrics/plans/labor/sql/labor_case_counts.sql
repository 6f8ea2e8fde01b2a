SELECT activity, unit_id AS location_id, pay_date, label, events::BIGINT AS target_events,
       (events * target)::DECIMAL(38, 6) AS stats_hours
FROM $staffing_units
WHERE activity IN ('surgical', 'recovery', 'sterile')
