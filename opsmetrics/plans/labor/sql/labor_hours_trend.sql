WITH worked AS (
    SELECT label, pay_date, sum(events * target) AS worked_hours
    FROM $staffing_units
    WHERE events * target IS NOT NULL
    GROUP BY ALL
), grid AS (
    SELECT DISTINCT label, pay_date
    FROM (SELECT label, min(pay_date) AS first_date, max(pay_date) AS last_date FROM worked GROUP BY ALL)
    JOIN calendar_days ON pay_date BETWEEN first_date AND last_date
), filled AS (
    SELECT label, pay_date, coalesce(worked_hours, 0)::DECIMAL(38, 6) AS stats_hours
    FROM grid LEFT JOIN worked USING (label, pay_date)
)
SELECT *, lag(stats_hours) OVER w AS previous_hours, stats_hours - previous_hours AS change_hours,
       sum(stats_hours) OVER (w ROWS 5 PRECEDING)
           / count(*) OVER (w ROWS 5 PRECEDING) AS mean_hours_6
FROM filled
WINDOW w AS (PARTITION BY label ORDER BY pay_date)
