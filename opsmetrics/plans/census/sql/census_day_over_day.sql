WITH entries AS $bed_entries,
compared AS (
    SELECT DISTINCT census_date FROM entries WHERE census_date - 1 IN (SELECT census_date FROM entries)
), beds AS (
    SELECT room_id, census_date,
           (SELECT min(visit_id) FROM entries e WHERE bed_name = room_name AND e.census_date = b.census_date) AS visit_id,
           (SELECT min(visit_id) FROM entries e WHERE bed_name = room_name AND e.census_date = b.census_date - 1) AS previous_visit_id
    FROM (SELECT *, unnest((SELECT list(census_date) FROM compared)) AS census_date FROM rooms WHERE data_source = 7) b
)
SELECT b.*,
       CASE WHEN b.visit_id IS NULL AND previous_visit_id IS NULL THEN 'empty' WHEN previous_visit_id IS NULL THEN 'filled'
            WHEN b.visit_id IS NULL THEN 'vacated' WHEN b.visit_id = previous_visit_id THEN 'stayed' ELSE 'replaced' END AS bed_change,
       coalesce(now.patient_id = earlier.patient_id, false) AS same_patient
FROM beds b
LEFT JOIN reg_accounts now ON now.visit_id = b.visit_id
LEFT JOIN reg_accounts earlier ON earlier.visit_id = previous_visit_id
