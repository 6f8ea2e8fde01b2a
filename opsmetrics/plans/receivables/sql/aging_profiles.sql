-- The profiles by which providers are segmented.
SELECT billing_provider_id AS provider_id, sum(ar_amount_active)::DECIMAL(28, 2) AS total_amount,
       sum(if(age_bucket = '0-30', ar_amount_active, 0)) / sum(ar_amount_active) AS share_0_30,
       sum(if(age_bucket = '31-60', ar_amount_active, 0)) / sum(ar_amount_active) AS share_31_60,
       sum(if(age_bucket = '61-90', ar_amount_active, 0)) / sum(ar_amount_active) AS share_61_90,
       sum(if(age_bucket = '91-120', ar_amount_active, 0)) / sum(ar_amount_active) AS share_91_120,
       sum(if(age_bucket = '121+', ar_amount_active, 0)) / sum(ar_amount_active) AS share_121_plus
FROM $aged_items
WHERE snapshot_date = (SELECT max(ar_history_date)::DATE FROM ar_history)
  AND age_bucket IS NOT NULL AND billing_provider_id IS NOT NULL
GROUP BY ALL
