WITH balances AS (
    SELECT snapshot_date AS month_end, department_id, sum(ar_amount_active)::DECIMAL(28, 2) AS ar_amount
    FROM $aged_items
    WHERE snapshot_date = last_day(snapshot_date)
    GROUP BY ALL
), charged AS (
    SELECT b.month_end, b.department_id, b.ar_amount, coalesce(sum(c.amount), 0)::DECIMAL(28, 2) AS charges_90_days
    FROM balances b
    LEFT JOIN $denied_charges c
           ON c.department_id IS NOT DISTINCT FROM b.department_id AND c.post_date BETWEEN b.month_end - 89 AND b.month_end
    GROUP BY ALL
)
SELECT *, CASE WHEN charges_90_days > 0 THEN ar_amount * 90 / charges_90_days END AS days_in_ar FROM charged
