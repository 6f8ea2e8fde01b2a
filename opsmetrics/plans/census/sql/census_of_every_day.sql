-- The census rows that a run at 23:50 writes, on each calendar day and on each day of June 2024:
-- a daily run does not need its day to be in the calendar.
WITH entries AS $bed_entries, tallies AS $adt_event_pivot,
days AS (
    SELECT calendar_date FROM calendar_days UNION SELECT DATE '2024-06-01' + range::INT FROM range(30)
), bed_days AS (
    SELECT *, unnest((SELECT list(calendar_date) FROM days)) AS today FROM rooms WHERE data_source = 7
), leavers AS (
    SELECT t.*, bed_name FROM tallies t JOIN entries e ON e.visit_id = t.visit_id AND e.census_date + 1 = t.event_date
    WHERE discharges = 1
), beds AS (
    SELECT *,
           EXISTS (FROM leavers WHERE bed_name = room_name AND event_date = today)
           AND (NOT EXISTS (FROM entries WHERE bed_name = room_name AND census_date = today)
                OR EXISTS (FROM entries WHERE bed_name = room_name AND census_date = today AND visit_id IS NULL)) AS emptied
    FROM bed_days
), lines AS (
    SELECT b.room_id, today, a.visit_id, admits, loa_begins, loa_returns, NULL AS left_at, 0 AS has_left, emptied
    FROM beds b
    LEFT JOIN entries e ON bed_name = room_name AND census_date = today
    LEFT JOIN reg_accounts a ON a.visit_id = e.visit_id
    LEFT JOIN tallies t ON t.visit_id = a.visit_id AND event_date = today
    WHERE NOT emptied AND coalesce(discharges, 0) = 0
    UNION ALL
    SELECT b.room_id, today, visit_id, admits, loa_begins, loa_returns, discharge_datetime, 1, emptied
    FROM beds b JOIN leavers ON bed_name = room_name AND event_date = today
    WHERE visit_id IN (SELECT visit_id FROM reg_accounts)
)
SELECT DISTINCT
       concat(room_id, '|', today, if(has_left = 1 AND NOT emptied, '|d', '')) AS census_id, 7 AS data_source,
       today AS census_date, today - INTERVAL 3 MILLISECONDS AS census_midnight, location_id, room_id, patient_id, visit_id,
       account_number, admit_datetime, left_at AS discharge_datetime,
       (SELECT name FROM lookups WHERE kind = 'registration_type' AND lookup_id = registration_type_id) AS service_line,
       (SELECT name FROM lookups WHERE kind = 'accommodation' AND lookup_id = accommodation_id) AS level_of_care,
       is_licensed, admits::INT AS is_admit, loa_begins::INT AS is_loa_begin,
       if(has_left = 0 AND lower(loa_status) = 'y', 1, 0) AS is_loa, loa_returns::INT AS is_loa_return,
       has_left AS is_discharge, 1 AS is_active, if(emptied, 0, 1) AS census_count, NULL::INT AS count_override,
       NULL::TIMESTAMP AS count_override_datetime, today + TIME '23:50:00' AS updated_datetime
FROM lines JOIN rooms USING (room_id) LEFT JOIN reg_accounts USING (visit_id)
