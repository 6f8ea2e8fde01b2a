WITH entries AS (
    FROM $bed_entries WHERE census_date IS NOT NULL
), bed_days AS (
    SELECT *, EXISTS (
        FROM entries e WHERE e.census_date = b.census_date AND bed_name = room_name AND visit_id IS NOT NULL
    ) AS occupied
    FROM (SELECT *, unnest((SELECT list(DISTINCT census_date) FROM entries)) AS census_date FROM rooms WHERE data_source = 7) b
), counts AS (
    SELECT census_date, location_id, count(*) AS beds, count(*) FILTER (is_licensed = 1) AS licensed_beds,
           count(*) FILTER (occupied) AS occupied_beds, count(*) FILTER (occupied AND is_licensed = 1) AS occupied_licensed_beds
    FROM bed_days
    GROUP BY ALL
)
SELECT *, occupied_beds / beds AS occupancy_rate, occupied_beds / nullif(licensed_beds, 0) AS licensed_rate FROM counts
