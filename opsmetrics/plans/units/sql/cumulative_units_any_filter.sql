-- The default selection: active charges by billing type and payer, on the working days of three date ranges.
WITH sales AS (
    SELECT lower(billing_type) AS billing_type, payer_id, sale_date, sum(units) AS units
    FROM $dated_sales
    WHERE lower(transaction_type) = 'charge' AND lower(status) = 'active'
    GROUP BY 1, 2, 3
), shown AS (
    SELECT calendar_date, unnest(['month', 'year', 'all']) AS grain,
           unnest([date_trunc('month', calendar_date), date_trunc('year', calendar_date), NULL]) AS period
    FROM calendar_days
    WHERE isodow(calendar_date) <= 5
      AND (calendar_date BETWEEN DATE '2023-03-15' AND DATE '2023-05-15'
           OR calendar_date BETWEEN DATE '2024-03-15' AND DATE '2024-05-15'
           OR calendar_date BETWEEN DATE '2024-08-01' AND DATE '2024-08-31')
), periods AS (
    SELECT grain, min(calendar_date) AS period_start, max(calendar_date) AS period_end,
           (SELECT max(date_of_service)::DATE FROM billing_transactions) AS last_sale_date
    FROM shown
    GROUP BY grain, period
), cells AS (
    SELECT *, sale_date IN (SELECT calendar_date FROM shown) AS is_shown,
           unnest((SELECT list(periods) FROM periods), recursive := true)
    FROM sales
)
SELECT billing_type, payer_id, grain, period_start, period_end,
       sum(units) FILTER (is_shown AND sale_date BETWEEN period_start AND period_end)::DECIMAL(28, 2) AS units_total,
       sum(units) FILTER (sale_date <= period_end AND period_start <= last_sale_date)::DECIMAL(28, 2) AS units_cumulative,
       last_sale_date
FROM cells
GROUP BY ALL
