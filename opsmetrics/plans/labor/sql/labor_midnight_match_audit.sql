WITH counts AS (
    SELECT activity, pay_date, count(DISTINCT event) AS day_events,
           count(DISTINCT event) FILTER (at_midnight) AS midnight_events
    FROM $staffing_events
    WHERE activity IN ('recovery', 'emergency', 'gastro')
    GROUP BY ALL
)
SELECT *, day_events - midnight_events AS lost_events, lost_events / nullif(day_events, 0) AS lost_share FROM counts
