WITH entries AS $bed_entries,
checked AS (
    SELECT event_id, visit_id, room_id, event_date AS discharge_date,
           (SELECT count(*) FROM entries WHERE bed_name = room_name AND census_date = event_date - 1) AS prior_rows,
           e.visit_id IN (SELECT o.visit_id FROM entries o WHERE bed_name = room_name AND census_date = event_date - 1) AS was_in_bed
    FROM $distinct_events e JOIN rooms r USING (room_id)
    WHERE subtype = 'discharge' AND r.data_source = 7
)
SELECT *, NOT was_in_bed AS was_absent FROM checked
