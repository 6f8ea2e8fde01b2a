SELECT 12 AS metric_id, first_day_of_month AS metric_value_date, 5 AS data_source, denial_location_id AS location_id,
       denial_department_id AS department_id, denial_billing_provider_id AS provider_id, NULL::BIGINT AS practice_id,
       denial_payer_id AS payer_id, NULL::VARCHAR AS service_line, lower(denial_category) AS report_group1,
       NULL::VARCHAR AS report_group2, NULL::VARCHAR AS report_group3, NULL::VARCHAR AS report_group4,
       NULL::VARCHAR AS report_group5, NULL::VARCHAR AS report_group6, NULL::VARCHAR AS report_group7,
       sum(coalesce(denial_recovery_amount, 0))::DECIMAL(28, 2) AS metric_value_numerator,
       sum(coalesce(denial_amount, 0))::DECIMAL(28, 2) AS metric_value_denominator,
       sum(coalesce(denial_amount, 0) - coalesce(denial_recovery_amount, 0))::DECIMAL(28, 2) AS metric_value,
       denial_update_date AS update_datetime
FROM $denials_full_refresh d JOIN calendar_days ON calendar_date = denial_posting_date
GROUP BY ALL
