-- The counts that the distinct-visit sketches estimate.
SELECT ['department_pay_date', 'department', 'pay_date'][grouping(department_id, pay_date) + 1] AS rollup_level,
       department_id, pay_date, count(*) AS row_count, count(DISTINCT visit_id) AS visits
FROM adt_events JOIN calendar_days ON calendar_date = event_datetime::DATE
WHERE visit_id IS NOT NULL AND pay_date IS NOT NULL
GROUP BY GROUPING SETS ((department_id, pay_date), department_id, pay_date)
