SELECT * REPLACE (TIMESTAMP '2024-06-11 23:50:00' AS update_datetime)
FROM $ar_aging_metric_backfill
WHERE report_group3::TIMESTAMP::DATE BETWEEN DATE '2024-04-01' AND DATE '2024-06-11'
