-- The active, posted professional charges, and whether each was ever denied.
SELECT *, EXISTS (FROM denials_source WHERE charge_transaction_id = transaction_id) AS was_denied
FROM billing_transactions
WHERE lower(billing_type) = 'pb' AND lower(transaction_type) = 'charge' AND lower(status) = 'active' AND post_date IS NOT NULL
