SELECT report_group3::TIMESTAMP::DATE AS snapshot_date, practice_id,
       (SELECT min(name) FROM lookups l WHERE kind = 'practice' AND l.practice_id = m.practice_id) AS practice_name,
       sum(if(report_group1 = '0-30', metric_value, 0))::DECIMAL(28, 2) AS amount_0_30,
       sum(if(report_group1 = '31-60', metric_value, 0))::DECIMAL(28, 2) AS amount_31_60,
       sum(if(report_group1 = '61-90', metric_value, 0))::DECIMAL(28, 2) AS amount_61_90,
       sum(if(report_group1 = '91-120', metric_value, 0))::DECIMAL(28, 2) AS amount_91_120,
       sum(if(report_group1 = '121+', metric_value, 0))::DECIMAL(28, 2) AS amount_121_plus,
       sum(if(report_group1 IS NULL, metric_value, 0))::DECIMAL(28, 2) AS amount_unknown,
       sum(metric_value)::DECIMAL(28, 2) AS total_amount,
       sum(if(report_group1 IN ('91-120', '121+'), metric_value, 0)) / sum(metric_value) AS share_over_90
FROM $ar_aging_metric_backfill m
GROUP BY 1, 2
