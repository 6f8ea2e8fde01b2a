WITH sales AS (
    SELECT sale_date, sum(units) AS units FROM $dated_sales GROUP BY ALL
), periods AS (
    SELECT grain, min(calendar_date) AS period_start, max(calendar_date) AS period_end,
           (SELECT max(date_of_service)::DATE FROM billing_transactions) AS last_sale_date
    FROM (
        SELECT calendar_date, unnest(['month', 'quarter', 'year', 'all']) AS grain,
               unnest([date_trunc('month', calendar_date), date_trunc('quarter', calendar_date),
                       date_trunc('year', calendar_date), NULL]) AS period
        FROM calendar_days
    )
    GROUP BY grain, period
)
SELECT grain, period_start, period_end,
       (SELECT sum(units) FROM sales WHERE sale_date BETWEEN period_start AND period_end)::DECIMAL(28, 2) AS units_total,
       CASE WHEN period_start <= last_sale_date
            THEN (SELECT sum(units) FROM sales WHERE sale_date <= period_end)::DECIMAL(28, 2) END AS units_cumulative,
       last_sale_date
FROM periods
