SELECT activity, unit_id, label,
       CASE WHEN label IS NOT NULL THEN 'no_target' WHEN unit_id IS NOT NULL THEN 'no_label' ELSE 'no_unit' END AS gap,
       sum(events)::DECIMAL(28, 2) AS target_events, min(pay_date) AS first_pay_date, max(pay_date) AS last_pay_date
FROM $staffing_units
WHERE target IS NULL AND events IS NOT NULL
GROUP BY ALL
