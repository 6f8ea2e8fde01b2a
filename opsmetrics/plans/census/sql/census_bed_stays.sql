WITH listed AS (
    SELECT DISTINCT * FROM $bed_entries WHERE visit_id IS NOT NULL AND census_date IS NOT NULL
), marked AS (
    SELECT *, lag(census_date) OVER w IS DISTINCT FROM census_date - 1 AS begins,
           lead(census_date) OVER w IS DISTINCT FROM census_date + 1 AS ends
    FROM listed
    WINDOW w AS (PARTITION BY visit_id, bed_name ORDER BY census_date)
), stays AS (
    SELECT visit_id, bed_name, a.census_date AS first_date, min(b.census_date) AS last_date
    FROM marked a JOIN marked b USING (visit_id, bed_name)
    WHERE a.begins AND b.ends AND b.census_date >= a.census_date
    GROUP BY ALL
)
SELECT *, (last_date - first_date + 1)::INT AS nights,
       row_number() OVER (PARTITION BY visit_id ORDER BY first_date, bed_name)::INT AS stay_number,
       last_date = (SELECT max(census_datetime)::DATE FROM room_census) AS is_current
FROM stays
