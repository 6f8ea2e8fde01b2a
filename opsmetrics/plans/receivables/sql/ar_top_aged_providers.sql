WITH providers AS (
    SELECT payer_id, billing_provider_id AS provider_id, sum(ar_amount_active)::DECIMAL(28, 2) AS aged_amount,
           count(DISTINCT transaction_id) AS transactions
    FROM $aged_items
    WHERE snapshot_date = (SELECT max(ar_history_date)::DATE FROM ar_history)
      AND service_date_age > 90 AND billing_provider_id IS NOT NULL
    GROUP BY ALL
)
SELECT payer_id, row_number() OVER (PARTITION BY payer_id ORDER BY aged_amount DESC, provider_id)::INT AS provider_rank,
       provider_id, aged_amount, transactions, aged_amount / sum(aged_amount) OVER (PARTITION BY payer_id) AS payer_share
FROM providers
QUALIFY provider_rank <= 10
