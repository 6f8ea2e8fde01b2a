SELECT date_trunc('quarter', denial_complete_date)::DATE AS completion_quarter, lower(denial_category) AS category,
       count(*) AS denials, count(*) FILTER (d.recovery_amount > 0) AS recovered_denials,
       coalesce(sum(d.denied_amount), 0)::DECIMAL(28, 2) AS denied_amount,
       coalesce(sum(d.recovery_amount), 0)::DECIMAL(28, 2) AS recovery_amount,
       coalesce(sum(d.adjustment_amount), 0)::DECIMAL(28, 2) AS adjustment_amount,
       CASE WHEN sum(d.denied_amount) > 0 THEN coalesce(sum(d.recovery_amount), 0) / sum(d.denied_amount) END AS recovery_rate,
       median(days_to_close::DOUBLE) AS median_days_to_close
FROM denials_source d
WHERE denial_complete_date IS NOT NULL
GROUP BY ALL
