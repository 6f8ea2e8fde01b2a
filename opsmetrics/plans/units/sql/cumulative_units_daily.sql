WITH sales AS (SELECT sale_date, sum(units) AS units FROM $dated_sales GROUP BY ALL)
SELECT calendar_date, (SELECT sum(units) FROM sales WHERE sale_date = calendar_date)::DECIMAL(28, 2) AS units_total,
       CASE WHEN calendar_date <= (SELECT max(date_of_service)::DATE FROM billing_transactions)
            THEN (SELECT sum(units) FROM sales WHERE sale_date <= calendar_date)::DECIMAL(28, 2) END AS units_cumulative
FROM calendar_days
