WITH history AS (
    FROM $room_census_backfill
), facts AS (
    SELECT unit_name, pay_date, activity, (events * target)::DECIMAL(38, 6) AS hours, NULL AS patient_day
    FROM $staffing_units
    WHERE events * target IS NOT NULL
    UNION ALL
    SELECT l.name, pay_date, NULL, NULL, (census_date, visit_id)
    FROM history
    JOIN calendar_days ON calendar_date = census_date
    LEFT JOIN lookups l ON l.kind = 'location' AND l.lookup_id = location_id
    WHERE is_discharge = 0 AND visit_id IS NOT NULL AND pay_date IS NOT NULL
), totals AS (
    SELECT [each FOR each IN ['ALDER', 'BIRCH', 'CEDAR', 'DUNE'] IF contains(lower(unit_name), lower(each))][1] AS site,
           pay_date, sum(hours) AS stats_hours, sum(hours) FILTER (activity = 'transfer') AS ward_hours,
           count(DISTINCT patient_day) AS patient_days
    FROM facts
    GROUP BY 1, 2
), periods AS (
    SELECT pay_date, bool_and(calendar_date IN (SELECT census_date FROM history)) AS is_complete
    FROM calendar_days
    GROUP BY pay_date
)
SELECT *, if(is_complete, stats_hours::DOUBLE / nullif(patient_days, 0), NULL) AS hours_per_patient_day
FROM totals JOIN periods USING (pay_date)
