WITH moves AS (
    SELECT r.location_id, room_id, event_id, event_datetime, subtype IN ('admit', 'transfer in') AS fills
    FROM $distinct_events e JOIN rooms r USING (room_id)
    WHERE subtype IN ('admit', 'transfer in', 'discharge', 'transfer out')
), gaps AS (
    SELECT location_id, event_datetime AS vacated, lead(event_datetime) OVER w AS filled,
           (epoch_us(filled) - epoch_us(vacated)) // 60000000 AS gap
    FROM moves
    WINDOW w AS (PARTITION BY room_id ORDER BY event_datetime, fills, event_id)
    QUALIFY NOT fills AND lead(fills) OVER w
)
SELECT location_id, date_trunc('month', vacated)::DATE AS vacated_month, count(*) AS turnovers,
       count(*) FILTER (vacated::DATE = filled::DATE) AS same_day_refills, avg(gap) AS mean_minutes, max(gap) AS max_minutes
FROM gaps
GROUP BY ALL
