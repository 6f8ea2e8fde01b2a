SELECT date_trunc('month', post_date)::DATE AS post_month, department_id, count(days) AS charges,
       count(*) - count(days) AS undated_charges,
       quantile_cont(days, 0.5) AS lag_p50, quantile_cont(days, 0.9) AS lag_p90,
       count(*) FILTER (days > 30) AS late_charges,
       coalesce(sum(amount) FILTER (days > 30), 0)::DECIMAL(28, 2) AS late_amount,
       count(*) FILTER (days > 30) / nullif(count(days), 0) AS late_share
FROM (SELECT *, CASE WHEN date_of_service::DATE > DATE '1900-01-01' THEN post_date - date_of_service::DATE END AS days
      FROM $denied_charges)
WHERE days >= 0 OR days IS NULL
GROUP BY ALL
