-- A day's peak is at its start or at an admission, so the visits present are counted at each of those.
WITH used AS (
    FROM $distinct_events WHERE visit_id IS NOT NULL
), visits AS (
    SELECT location_id, event_datetime AS came_at,
           (SELECT max(event_datetime) FROM used d WHERE d.visit_id = a.visit_id AND d.subtype = 'discharge') AS left_at
    FROM used a
    WHERE subtype = 'admit'
    QUALIFY row_number() OVER (PARTITION BY visit_id ORDER BY event_datetime, event_id) = 1
), reported AS (
    SELECT calendar_date FROM calendar_days
    WHERE calendar_date BETWEEN (SELECT min(event_date) FROM used) AND (SELECT max(event_date) FROM used)
), instants AS (
    SELECT location_id, unnest((SELECT list(calendar_date::TIMESTAMP) FROM reported)) AS instant
    FROM (SELECT DISTINCT location_id FROM visits)
    UNION
    SELECT location_id, came_at FROM visits WHERE came_at::DATE IN (FROM reported)
), counted AS (
    SELECT i.location_id, instant, count(came_at) AS present
    FROM instants i
    LEFT JOIN visits v
           ON v.location_id IS NOT DISTINCT FROM i.location_id AND came_at <= instant AND instant < coalesce(left_at, 'infinity')
    GROUP BY ALL
)
SELECT location_id, instant::DATE AS calendar_date, first(present ORDER BY instant) AS opening_count,
       max(present) AS peak_count, first(instant ORDER BY present DESC, instant) AS peak_at
FROM counted
GROUP BY ALL
