WITH activity (source_table, activity_date, units) AS (
    SELECT 'billing_transactions', date_of_service::DATE, coalesce(units, 0) FROM billing_transactions
    UNION ALL SELECT 'visit_cases', service_datetime::DATE, NULL FROM visit_cases
    UNION ALL SELECT 'adt_events', event_datetime::DATE, NULL FROM adt_events
)
SELECT source_table,
       CASE WHEN activity_date IS NULL THEN 'no_date' WHEN calendar_date IS NULL THEN 'outside_calendar' ELSE 'no_pay_date' END AS problem,
       activity_date, count(*) AS row_count, sum(units)::DECIMAL(28, 2) AS units
FROM activity LEFT JOIN calendar_days ON calendar_date = activity_date
WHERE pay_date IS NULL
GROUP BY ALL
