WITH balances AS (
    SELECT transaction_id, snapshot_date AS month_end, sum(ar_amount_active) AS amount,
           coalesce(arg_max(age_bucket, service_date_age), 'unknown') AS bucket
    FROM $aged_items
    WHERE snapshot_date = last_day(snapshot_date)
    GROUP BY ALL
), moves AS (
    SELECT a.month_end, a.bucket AS from_bucket, coalesce(b.bucket, 'closed') AS to_bucket, count(*) AS balances,
           sum(a.amount)::DECIMAL(28, 2) AS amount
    FROM balances a
    LEFT JOIN balances b ON b.transaction_id = a.transaction_id AND b.month_end = last_day(a.month_end + 1)
    WHERE last_day(a.month_end + 1) IN (SELECT ar_history_date::DATE FROM ar_history)
    GROUP BY ALL
)
SELECT *, amount / sum(amount) OVER (PARTITION BY month_end, from_bucket) AS roll_rate FROM moves
