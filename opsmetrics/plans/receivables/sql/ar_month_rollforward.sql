WITH balances AS (
    SELECT transaction_id, payer_id, snapshot_date AS month_end, sum(ar_amount_active) AS amount
    FROM $aged_items
    WHERE snapshot_date = last_day(snapshot_date)
    GROUP BY ALL
), carried AS (
    SELECT * REPLACE (last_day(month_end + 1) AS month_end) FROM balances
), paired AS (
    SELECT coalesce(a.transaction_id, b.transaction_id) AS transaction_id, coalesce(a.payer_id, b.payer_id) AS payer_id,
           coalesce(a.month_end, b.month_end) AS month_end, a.amount AS earlier, b.amount AS later
    FROM carried a
    FULL JOIN balances b
      ON a.transaction_id = b.transaction_id AND a.month_end = b.month_end AND a.payer_id IS NOT DISTINCT FROM b.payer_id
), explained AS (
    SELECT *,
           CASE WHEN earlier IS NOT NULL AND later IS NOT NULL THEN 'changed'
                WHEN earlier IS NULL THEN if(EXISTS (
                    FROM carried c WHERE c.transaction_id = p.transaction_id AND c.month_end = p.month_end), 'in', 'new')
                ELSE if(EXISTS (
                    FROM balances c WHERE c.transaction_id = p.transaction_id AND c.month_end = p.month_end), 'out', 'closed')
           END AS cause
    FROM paired p
    WHERE month_end IN (SELECT ar_history_date::DATE FROM ar_history)
      AND date_trunc('month', month_end)::DATE - 1 IN (SELECT ar_history_date::DATE FROM ar_history)
)
SELECT month_end, payer_id,
       coalesce(sum(earlier), 0)::DECIMAL(28, 2) AS opening_amount,
       sum(if(cause = 'new', later, 0))::DECIMAL(28, 2) AS new_amount,
       sum(if(cause = 'in', later, 0))::DECIMAL(28, 2) AS moved_in_amount,
       sum(if(cause = 'changed', later - earlier, 0))::DECIMAL(28, 2) AS changed_amount,
       sum(if(cause = 'out', earlier, 0))::DECIMAL(28, 2) AS moved_out_amount,
       sum(if(cause = 'closed', earlier, 0))::DECIMAL(28, 2) AS closed_amount,
       coalesce(sum(later), 0)::DECIMAL(28, 2) AS closing_amount
FROM explained
GROUP BY ALL
