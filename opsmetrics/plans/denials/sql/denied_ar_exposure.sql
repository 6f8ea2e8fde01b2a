WITH items AS (
    SELECT *, (
        SELECT bool_or(denial_complete_date IS NULL OR denial_complete_date > snapshot_date)
        FROM denials_source
        WHERE charge_transaction_id = transaction_id AND denial_post_date <= snapshot_date
    ) AS any_open
    FROM $aged_items
)
SELECT snapshot_date, payer_id, CASE any_open WHEN true THEN 'open' WHEN false THEN 'closed' ELSE 'none' END AS denial_state,
       sum(ar_amount_active)::DECIMAL(28, 2) AS amount,
       sum(if(service_date_age > 90, ar_amount_active, 0))::DECIMAL(28, 2) AS amount_over_90,
       count(DISTINCT transaction_id) AS transactions
FROM items
GROUP BY ALL
