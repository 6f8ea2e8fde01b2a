WITH assigned AS (
    SELECT transaction_id, practice_id FROM $transaction_practice_assignment
), facts AS (
    SELECT practice_id, post_date AS day, lower(transaction_type) AS kind, amount, NULL::DECIMAL(28, 2) AS part
    FROM billing_transactions JOIN assigned USING (transaction_id)
    WHERE lower(billing_type) = 'pb' AND lower(status) = 'active'
      AND lower(transaction_type) IN ('charge', 'payment', 'adjustment')
    UNION ALL
    SELECT practice_id, denial_post_date, 'denial', denied_amount, recovery_amount
    FROM denials_source LEFT JOIN assigned ON transaction_id = charge_transaction_id
    UNION ALL
    SELECT practice_id, left(report_group3, 10)::DATE AS day, 'receivable', metric_value,
           if(report_group1 IN ('91-120', '121+'), metric_value, 0)
    FROM $ar_aging_metric_backfill
    QUALIFY day = max(day) OVER (PARTITION BY date_trunc('month', day))
)
SELECT practice_id, date_trunc('month', day)::DATE AS report_month,
       coalesce(sum(amount) FILTER (kind = 'charge'), 0)::DECIMAL(28, 2) AS charge_amount,
       coalesce(sum(amount) FILTER (kind = 'payment'), 0)::DECIMAL(28, 2) AS payment_amount,
       coalesce(sum(amount) FILTER (kind = 'adjustment'), 0)::DECIMAL(28, 2) AS adjustment_amount,
       count(*) FILTER (kind = 'denial') AS denials,
       coalesce(sum(amount) FILTER (kind = 'denial'), 0)::DECIMAL(28, 2) AS denied_amount,
       coalesce(sum(part) FILTER (kind = 'denial'), 0)::DECIMAL(28, 2) AS recovered_amount,
       coalesce(sum(amount) FILTER (kind = 'receivable'), 0)::DECIMAL(28, 2) AS ar_amount,
       coalesce(sum(part) FILTER (kind = 'receivable'), 0)::DECIMAL(28, 2) AS ar_over_90
FROM facts
WHERE day IS NOT NULL
GROUP BY 1, 2
