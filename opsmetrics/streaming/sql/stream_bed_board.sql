WITH latest AS (
    SELECT room_id, event_id, event_datetime, visit_id,
           CASE WHEN subtype IN ('admit', 'transfer in', 'loa in') THEN 'occupied' WHEN subtype = 'loa out' THEN 'on_leave'
                WHEN subtype IN ('discharge', 'transfer out') THEN 'empty' END AS state
    FROM $distinct_events
    WHERE state IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY room_id ORDER BY event_datetime DESC, event_id DESC) = 1
)
SELECT room_id, room_name, location_id, coalesce(state, 'unknown') AS bed_state, if(state = 'empty', NULL, visit_id) AS visit_id,
       event_id AS last_event_id, event_datetime AS state_since
FROM rooms LEFT JOIN latest USING (room_id)
