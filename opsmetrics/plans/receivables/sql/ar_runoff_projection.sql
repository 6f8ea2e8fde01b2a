WITH RECURSIVE month_ends AS (
    SELECT DISTINCT ar_history_date::DATE AS month_end FROM ar_history WHERE ar_history_date::DATE = last_day(ar_history_date)
), balances AS (
    SELECT transaction_id, payer_id, snapshot_date AS month_end, sum(ar_amount_active)::DOUBLE AS amount,
           coalesce(arg_max(age_bucket, service_date_age), 'unknown') AS bucket
    FROM $aged_items
    WHERE snapshot_date = last_day(snapshot_date)
    GROUP BY ALL
), moves AS (
    SELECT a.payer_id, a.bucket AS from_bucket, b.bucket AS to_bucket, sum(a.amount) AS earlier, sum(b.amount) AS later
    FROM balances a
    LEFT JOIN balances b
           ON b.transaction_id = a.transaction_id AND b.payer_id IS NOT DISTINCT FROM a.payer_id
          AND b.month_end = last_day(a.month_end + 1)
    WHERE last_day(a.month_end + 1) IN (FROM month_ends)
    GROUP BY ALL
), carry AS (
    SELECT *, later / sum(earlier) OVER (PARTITION BY payer_id, from_bucket) AS rate FROM moves
), projected AS (
    SELECT payer_id, 0 AS months_ahead, bucket, sum(amount) AS amount
    FROM balances
    WHERE month_end = (SELECT max(month_end) FROM month_ends)
    GROUP BY payer_id, bucket
    UNION ALL
    SELECT p.payer_id, p.months_ahead + 1, c.to_bucket, sum(p.amount * c.rate)
    FROM projected p JOIN carry c ON c.payer_id IS NOT DISTINCT FROM p.payer_id AND c.from_bucket = p.bucket
    WHERE p.months_ahead < 12
    GROUP BY 1, 2, 3
), grid AS (
    SELECT *, unnest(['0-30', '31-60', '61-90', '91-120', '121+', 'unknown']) AS age_bucket
    FROM (SELECT DISTINCT payer_id, unnest(range(1, 13))::INT AS months_ahead FROM projected)
)
SELECT g.*, coalesce(p.amount, 0) AS projected_amount
FROM grid g
LEFT JOIN projected p
       ON p.payer_id IS NOT DISTINCT FROM g.payer_id AND p.months_ahead = g.months_ahead AND p.bucket = g.age_bucket
