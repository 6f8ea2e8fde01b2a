WITH used AS (
    SELECT unnest(['location', 'department', 'provider', 'charge']) AS key_kind,
           unnest([denial_location_id, denial_department_id, denial_billing_provider_id, denial_transaction_charge_id])
               AS warehouse_key,
           denial_amount, denial_posting_date
    FROM $denials_full_refresh
), known (key_kind, warehouse_key) AS (
    SELECT kind, lookup_id FROM lookups WHERE kind IN ('location', 'department')
    UNION SELECT 'provider', child_provider_id FROM provider_links
    UNION SELECT 'charge', '5~' || transaction_id FROM billing_transactions
)
SELECT key_kind, warehouse_key, count(*) AS denials, coalesce(sum(denial_amount), 0)::DECIMAL(28, 2) AS denied_amount,
       min(denial_posting_date) AS first_post_date
FROM used ANTI JOIN known USING (key_kind, warehouse_key)
GROUP BY ALL
