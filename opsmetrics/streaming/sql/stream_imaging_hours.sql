SELECT activity, label, pay_date, sum(source_rows)::BIGINT AS charges, sum(events)::DECIMAL(28, 2) AS units,
       sum(events * target)::DECIMAL(38, 6) AS stats_hours
FROM $staffing_units
WHERE activity IN ('ct', 'mri', 'ultrasound')
GROUP BY ALL
