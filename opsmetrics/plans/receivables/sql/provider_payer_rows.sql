-- The counts that the sketch of hot pairs estimates.
SELECT billing_provider_id AS provider_id, current_payer_id AS payer_id, count(*) AS row_count
FROM ar_history
WHERE billing_provider_id IS NOT NULL AND current_payer_id IS NOT NULL
GROUP BY ALL
