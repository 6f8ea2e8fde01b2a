WITH totals AS (
    SELECT first_day_of_month, data_source, location_id, department_id, billing_provider_id, payer_id, age_bucket,
           ar_history_date,
           CASE WHEN claimed_practice IN (SELECT practice_id FROM lookups WHERE kind = 'practice')
                THEN claimed_practice END AS practice_id,
           ar_amount_active
    FROM $attributed_items i JOIN calendar_days ON calendar_date = snapshot_date
)
SELECT 11 AS metric_id, first_day_of_month AS metric_value_date, data_source, location_id, department_id,
       billing_provider_id AS provider_id, practice_id, payer_id, NULL::VARCHAR AS service_line,
       age_bucket AS report_group1, 'Snapshot' AS report_group2,
       strftime(ar_history_date, '%Y-%m-%d %H:%M:%S') AS report_group3,
       NULL::VARCHAR AS report_group4, NULL::VARCHAR AS report_group5,
       NULL::VARCHAR AS report_group6, NULL::VARCHAR AS report_group7,
       NULL::DECIMAL(28, 2) AS metric_value_numerator, NULL::DECIMAL(28, 2) AS metric_value_denominator,
       sum(ar_amount_active)::DECIMAL(28, 2) AS metric_value, TIMESTAMP '2024-07-01 06:00:00' AS update_datetime
FROM totals
GROUP BY ALL
