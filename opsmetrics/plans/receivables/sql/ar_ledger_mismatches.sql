WITH balances AS (
    SELECT transaction_id, count(*) AS listings, sum(ar_amount_active)::DECIMAL(28, 2) AS open_amount
    FROM $aged_items
    WHERE snapshot_date = (SELECT max(ar_history_date)::DATE FROM ar_history)
    GROUP BY ALL
), checked AS (
    SELECT b.transaction_id, unnest([
               if(t.transaction_id IS NULL, 'no_charge', NULL),
               if(t.transaction_id IS NULL
                  OR (lower(billing_type) = 'pb' AND lower(transaction_type) = 'charge' AND lower(status) = 'active'),
                  NULL, 'not_billable'),
               if(open_amount > amount, 'exceeds_charge', NULL),
               if(listings > 1, 'listed_twice', NULL)
           ]) AS problem, open_amount, amount AS charge_amount
    FROM balances b LEFT JOIN billing_transactions t ON t.transaction_id = b.transaction_id
)
FROM checked WHERE problem IS NOT NULL
