WITH entries AS $bed_entries
SELECT t.event_date AS census_date, r.room_id, t.visit_id, r.room_name, max(discharge_datetime) AS discharge_datetime
FROM $adt_event_pivot t
JOIN entries e ON e.visit_id = t.visit_id AND e.census_date + 1 = t.event_date
JOIN rooms r ON r.room_name = e.bed_name AND r.data_source = 7
LEFT JOIN entries now ON now.bed_name = e.bed_name AND now.census_date = t.event_date
WHERE discharges = 1 AND now.visit_id IS NULL
GROUP BY ALL
