WITH backlog AS (
    SELECT calendar_date AS month_end, payer_id, denied_amount, (calendar_date - denial_post_date)::INT AS age
    FROM calendar_days
    JOIN denials_source
      ON denial_post_date <= calendar_date AND coalesce(denial_complete_date > calendar_date, true)
    WHERE calendar_date = last_day(calendar_date) AND calendar_date <= (SELECT max(denial_post_date) FROM denials_source)
)
SELECT month_end, payer_id,
       ['0-30', '31-60', '61-90', '91-120', '121+'][least(greatest(age - 1, 0) // 30, 4) + 1] AS age_bucket,
       count(*) AS open_denials, coalesce(sum(denied_amount), 0)::DECIMAL(28, 2) AS open_amount, max(age) AS oldest_age
FROM backlog
GROUP BY ALL
