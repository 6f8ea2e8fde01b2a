WITH moves AS $distinct_events
SELECT a.event_id AS admit_event_id, d.event_id AS discharge_event_id, a.visit_id, a.event_datetime AS admitted_at,
       d.event_datetime AS discharged_at, (epoch_us(d.event_datetime) - epoch_us(a.event_datetime)) // 60000000 AS stay_minutes
FROM moves a
LEFT JOIN moves d
       ON d.subtype = 'discharge' AND d.visit_id = a.visit_id
      AND d.event_datetime BETWEEN a.event_datetime AND a.event_datetime + INTERVAL 720 HOURS
WHERE a.subtype = 'admit' AND a.visit_id IS NOT NULL
