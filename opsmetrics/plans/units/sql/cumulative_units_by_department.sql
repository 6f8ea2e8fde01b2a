WITH sales AS (
    SELECT department_id, sale_date, sum(units) AS units
    FROM $dated_sales
    WHERE lower(transaction_type) = 'charge' AND lower(status) = 'active'
    GROUP BY ALL
), grid AS (
    SELECT department_id, unnest((
        SELECT list(calendar_date) FROM calendar_days WHERE calendar_date BETWEEN DATE '2024-03-15' AND DATE '2024-09-30'
    )) AS calendar_date
    FROM (SELECT DISTINCT department_id FROM sales)
)
SELECT *, CASE WHEN calendar_date <= (SELECT max(date_of_service)::DATE FROM billing_transactions) THEN (
    SELECT sum(units) FROM sales s WHERE s.department_id IS NOT DISTINCT FROM g.department_id AND sale_date <= calendar_date
)::DECIMAL(28, 2) END AS units_cumulative
FROM grid g
