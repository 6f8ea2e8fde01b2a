SELECT snapshot_date, data_source, payer_id, age_bucket, first_day_of_month AS metric_value_date, count(*) AS row_count,
       sum(ar_amount_active)::DECIMAL(28, 2) AS metric_value
FROM $aged_items i JOIN calendar_days ON calendar_date = snapshot_date
GROUP BY ALL
