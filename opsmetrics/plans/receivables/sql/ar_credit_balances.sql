WITH nets AS (
    SELECT transaction_id, ar_history_date::DATE AS snapshot_date, min(current_payer_id) AS payer_id,
           sum(ar_amount_active)::DECIMAL(28, 2) AS net
    FROM ar_history
    GROUP BY ALL
), snapshots AS (
    SELECT DISTINCT snapshot_date FROM nets
), credits AS (
    SELECT n.*, (
        SELECT max(s.snapshot_date) FROM snapshots s
        WHERE NOT EXISTS (FROM nets o WHERE o.transaction_id = n.transaction_id AND o.snapshot_date = s.snapshot_date AND o.net < 0)
    ) AS last_break
    FROM nets n
    WHERE net < 0 AND snapshot_date = (SELECT max(snapshot_date) FROM snapshots)
)
SELECT transaction_id, c.snapshot_date, payer_id, net AS credit_amount, min(s.snapshot_date) AS credit_since,
       count(*) AS snapshots_in_credit, (c.snapshot_date - min(s.snapshot_date))::INT AS days_in_credit
FROM credits c JOIN snapshots s ON last_break IS NULL OR s.snapshot_date > last_break
GROUP BY 1, 2, 3, 4
