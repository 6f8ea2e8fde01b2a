WITH arrivals AS (
    SELECT department_id, event_type, date_trunc('hour', event_datetime) - to_hours(unnest([0, 1, 2, 3])) AS window_start
    FROM $distinct_events e JOIN lookups ON kind = 'department' AND lookup_id = department_id
    WHERE event_type IN (1, 3) AND ends_with(lower(name), 'emergency')
)
SELECT department_id, window_start, window_start + INTERVAL 4 HOURS AS window_end, count(*) AS arrivals,
       count(*) FILTER (event_type = 1) AS admissions
FROM arrivals
GROUP BY ALL
