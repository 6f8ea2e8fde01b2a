SELECT snapshot_date, payer_id,
       sum(if(age_bucket = '0-30', ar_amount_active, 0))::DECIMAL(28, 2) AS amount_0_30,
       sum(if(age_bucket = '31-60', ar_amount_active, 0))::DECIMAL(28, 2) AS amount_31_60,
       sum(if(age_bucket = '61-90', ar_amount_active, 0))::DECIMAL(28, 2) AS amount_61_90,
       sum(if(age_bucket = '91-120', ar_amount_active, 0))::DECIMAL(28, 2) AS amount_91_120,
       sum(if(age_bucket = '121+', ar_amount_active, 0))::DECIMAL(28, 2) AS amount_121_plus,
       sum(if(age_bucket IS NULL, ar_amount_active, 0))::DECIMAL(28, 2) AS amount_unknown,
       sum(ar_amount_active)::DECIMAL(28, 2) AS total_amount,
       count(DISTINCT transaction_id) AS transactions,
       sum(if(service_date_age > 90, ar_amount_active, 0)) / sum(ar_amount_active) AS share_over_90,
       sum(ar_amount_active::DECIMAL(28, 2) * service_date_age) FILTER (service_date_age >= 0)
           / sum(ar_amount_active) FILTER (service_date_age >= 0) AS mean_age
FROM $aged_items
GROUP BY ALL
