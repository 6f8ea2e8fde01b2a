SELECT event_id, visit_id, event_datetime AS left_at, lead(event_datetime) OVER w AS ended_at,
       CASE lead(subtype) OVER w WHEN 'loa in' THEN 'return' WHEN 'discharge' THEN 'discharge'
            WHEN 'loa out' THEN 'new_leave' ELSE 'open' END AS ended_by,
       (ended_at::DATE - event_date)::INT AS midnights_away
FROM $distinct_events
WHERE visit_id IS NOT NULL AND subtype IN ('loa out', 'loa in', 'discharge')
WINDOW w AS (PARTITION BY visit_id ORDER BY event_datetime, event_id)
QUALIFY subtype = 'loa out'
