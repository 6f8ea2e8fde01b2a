SELECT department_id, sale_month, sum(units)::DECIMAL(28, 2) AS units_total,
       (sum(sum(units)) OVER (PARTITION BY department_id ORDER BY sale_month))::DECIMAL(28, 2) AS units_cumulative
FROM $dated_sales
WHERE units IS NOT NULL
GROUP BY department_id, sale_month
